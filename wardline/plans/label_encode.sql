-- Dense 0-based codes of the measured labelled patients' chart numbers in ascending order.
with k as (select distinct patient_no from patients where patient_no in (select patient_no from vitals))
select patient_no, cast(row_number() over (order by patient_no) - 1 as integer) as code from k
