-- Occurrences and distinct patients per cleaned token.
with p as (select distinct * from patients),
cells as (
  select patient_no, 'bacteria' as list_column, bacteria as cell from p
  union all select patient_no, 'comorbidities', comorbidities from p
  union all select patient_no, 'antibiotics', antibiotics from p),
c as (select * from cells where not (cell is null or cell in ('', ' ') or contains(cell, '0'))),
l as (select patient_no, list_column, string_split(cell, ',') as parts from c),
e as (select patient_no, list_column, parts, unnest(range(len(parts))) as position from l),
t as (select patient_no, list_column, parts[position + 1] as token from e where parts[position + 1] <> '')
select list_column, token, cast(count(*) as bigint) as occurrences, cast(count(distinct patient_no) as bigint) as patients
from t group by all
