-- Unshuffled stratified 5-fold assignment of measured labelled patients, classes by first appearance.
with e as (select distinct p.patient_no, p.target from patients p where p.patient_no in (select patient_no from vitals)),
c as (select target, count(*) as m, min(patient_no) as first from e group by target),
o as (select target, m, coalesce(sum(m) over (order by first rows between unbounded preceding and 1 preceding), 0) as off from c),
r as (select e.patient_no, e.target, row_number() over (partition by e.target order by e.patient_no) - 1 as rn, o.m, o.off
      from e join o using (target)),
s as (select *,
  floor((off + m - 1 - 0) / 5) - floor((off - 1 - 0) / 5) as s0,
  floor((off + m - 1 - 1) / 5) - floor((off - 1 - 1) / 5) as s1,
  floor((off + m - 1 - 2) / 5) - floor((off - 1 - 2) / 5) as s2,
  floor((off + m - 1 - 3) / 5) - floor((off - 1 - 3) / 5) as s3 from r)
select patient_no, target, cast((rn >= s0)::int + (rn >= s0 + s1)::int + (rn >= s0 + s1 + s2)::int + (rn >= s0 + s1 + s2 + s3)::int as integer) as fold
from s
