-- Distinct labelled patients per class and their share.
with p as (select distinct patient_no, target from patients)
select target, cast(count(*) as bigint) as patients, count(*) / (select count(*) from p) as share from p group by target
