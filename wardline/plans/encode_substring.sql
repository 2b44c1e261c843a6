-- Substring containment of each frequent token in the normalised cells of the comparison job.
with p as (select distinct * from patients),
s as (select patient_no, coalesce(comorbidities, '') as comorbidities,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      coalesce(antibiotics, ''), '[0-9]+', '', 'g'), 'mg', '', 'g'), ' g', '', 'g'), '[^\n]g', '', 'g'), '\t', '', 'g'), ' ', '', 'g') as antibiotics,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      coalesce(bacteria, ''), '[0-9]+', '', 'g'), 'mg', '', 'g'), ' g', '', 'g'), '[^\n]g', '', 'g'), '\t', '', 'g'), ' ', '', 'g') as bacteria
  from p),
cells as (select patient_no, 'comorbidities' as list_column, comorbidities as cell from s
  union all select patient_no, 'antibiotics', antibiotics from s
  union all select patient_no, 'bacteria', bacteria from s),
l as (select patient_no, list_column, string_split(cell, ',') as parts from cells),
x as (select patient_no, list_column, parts, unnest(range(len(parts))) as pos from l),
t as (select list_column, parts[pos + 1] as token from x where parts[pos + 1] <> ''
      and (list_column <> 'comorbidities' or not contains(parts[pos + 1], '0'))),
v as (select list_column, token from t group by all having count(*) > 3)
select cells.patient_no, v.list_column, v.token, case when contains(cells.cell, v.token) then 1 else 0 end as value
from cells join v using (list_column)
