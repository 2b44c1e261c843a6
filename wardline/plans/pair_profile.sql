-- Per-class 10 x 10 histograms of every pair of the seven numeric features of measured patients.
with m as (select patient_no,
    avg(temperature) filter (where not isnan(temperature)) as mean_temperature,
    avg(pulse) filter (where not isnan(pulse)) as mean_pulse,
    avg(resp_rate) filter (where not isnan(resp_rate)) as mean_resp_rate,
    avg(nbp_sys) filter (where not isnan(nbp_sys)) as mean_nbp_sys,
    avg(nbp_dia) filter (where not isnan(nbp_dia)) as mean_nbp_dia
  from vitals group by patient_no),
e as (select * from (select distinct * from patients) join m using (patient_no)),
u as (select patient_no, target, 0 as ord, 'gender' as feature, cast(gender as double) as x from e
  union all select patient_no, target, 1, 'age', cast(age as double) from e
  union all select patient_no, target, 2, 'mean_temperature', mean_temperature from e
  union all select patient_no, target, 3, 'mean_pulse', mean_pulse from e
  union all select patient_no, target, 4, 'mean_resp_rate', mean_resp_rate from e
  union all select patient_no, target, 5, 'mean_nbp_sys', mean_nbp_sys from e
  union all select patient_no, target, 6, 'mean_nbp_dia', mean_nbp_dia from e),
r as (select feature, min(x) as lo, max(x) as hi from u group by feature),
b as (select u.patient_no, u.target, u.ord, u.feature,
  case when r.hi = r.lo then 0 else least(cast(floor(10 * (u.x - r.lo) / (r.hi - r.lo)) as integer), 9) end as bin
  from u join r using (feature) where u.x is not null)
select a.target, a.feature as feature_a, c.feature as feature_b, cast(a.bin as integer) as bin_a, cast(c.bin as integer) as bin_b,
  cast(count(*) as bigint) as patients
from b a join b c on a.patient_no = c.patient_no and a.ord <= c.ord
group by all
