-- Dose-stripped token occurrences whose token occurs more than 3 times in its column.
with p as (select distinct * from patients),
s as (
  select patient_no,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      coalesce(antibiotics, ''), '[0-9]+', '', 'g'), 'mg', '', 'g'), ' g', '', 'g'), '[^\n]g', '', 'g'), '\t', '', 'g'), ' ', '', 'g') as antibiotics,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      coalesce(bacteria, ''), '[0-9]+', '', 'g'), 'mg', '', 'g'), ' g', '', 'g'), '[^\n]g', '', 'g'), '\t', '', 'g'), ' ', '', 'g') as bacteria
  from p),
cells as (select patient_no, 'antibiotics' as list_column, antibiotics as cell from s
  union all select patient_no, 'bacteria', bacteria from s),
l as (select patient_no, list_column, string_split(cell, ',') as parts from cells),
e as (select patient_no, list_column, parts, unnest(range(len(parts))) as position from l),
t as (select patient_no, list_column, cast(position as integer) as position, parts[position + 1] as token from e where parts[position + 1] <> ''),
f as (select list_column, token from t group by all having count(*) > 3)
select t.* from t join f using (list_column, token)
