-- Scoring-cohort tokens that the training vocabulary of the same column never saw.
with tok as (
  select src, patient_no, list_column, parts[position + 1] as token from (
    select src, patient_no, list_column, parts, unnest(range(len(parts))) as position from (
      select src, patient_no, list_column, string_split(cell, ',') as parts from (
        select 'train' as src, patient_no, 'bacteria' as list_column, bacteria as cell from patients
        union all select 'train', patient_no, 'comorbidities', comorbidities from patients
        union all select 'train', patient_no, 'antibiotics', antibiotics from patients
        union all select 'score', patient_no, 'bacteria', bacteria from scoring_patients
        union all select 'score', patient_no, 'comorbidities', comorbidities from scoring_patients
        union all select 'score', patient_no, 'antibiotics', antibiotics from scoring_patients)
      where not (cell is null or cell in ('', ' ') or contains(cell, '0'))))
  where parts[position + 1] <> '')
select list_column, token, cast(count(distinct patient_no) as bigint) as scoring_patients, cast(count(*) as bigint) as occurrences
from tok s where src = 'score'
  and not exists (select 1 from tok k where k.src = 'train' and k.list_column = s.list_column and k.token = s.token)
group by all
