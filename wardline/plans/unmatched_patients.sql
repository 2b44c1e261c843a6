-- Patients without readings and readings of chart numbers found in neither cohort.
with c as (select patient_no, count(*) as n from vitals group by patient_no)
select distinct patient_no, 'training_no_vitals' as kind, cast(0 as bigint) as vitals_rows from patients
  where patient_no not in (select patient_no from c)
union all
select distinct patient_no, 'scoring_no_vitals', cast(0 as bigint) from scoring_patients
  where patient_no not in (select patient_no from c)
union all
select patient_no, 'unknown_patient', cast(n as bigint) from c
  where patient_no not in (select patient_no from patients) and patient_no not in (select patient_no from scoring_patients)
