-- Distinct cleaned tokens per list column, numbered by first appearance (patient_no, then position).
with p as (select distinct * from patients),
cells as (
  select patient_no, 'bacteria' as list_column, bacteria as cell from p
  union all select patient_no, 'comorbidities', comorbidities from p
  union all select patient_no, 'antibiotics', antibiotics from p),
c as (select * from cells where not (cell is null or cell in ('', ' ') or contains(cell, '0'))),
l as (select patient_no, list_column, string_split(cell, ',') as parts from c),
e as (select patient_no, list_column, parts, unnest(range(len(parts))) as position from l),
t as (select patient_no, list_column, position, parts[position + 1] as token from e where parts[position + 1] <> ''),
s as (select list_column, token, count(*) as occurrences, min(patient_no * 100000 + position) as first_seen from t group by all)
select list_column, token,
  cast(row_number() over (partition by list_column order by first_seen) - 1 as integer) as idx,
  cast(occurrences as bigint) as occurrences
from s
