-- Frequent comorbidity codes (codes containing '0' dropped) numbered by first appearance.
with p as (select distinct * from patients),
l as (select patient_no, string_split(coalesce(comorbidities, ''), ',') as parts from p),
e as (select patient_no, parts, unnest(range(len(parts))) as position from l),
t as (select patient_no, position, parts[position + 1] as token from e
      where parts[position + 1] <> '' and not contains(parts[position + 1], '0')),
g as (select token, count(*) as occurrences, min(patient_no * 100000 + position) as first_seen from t group by all having count(*) > 3)
select token, cast(row_number() over (order by first_seen) - 1 as integer) as idx, cast(occurrences as bigint) as occurrences from g
