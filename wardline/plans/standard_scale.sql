-- The seven numeric features of measured patients standardised with the population sd.
with m as (select patient_no,
    avg(temperature) filter (where not isnan(temperature)) as mean_temperature,
    avg(pulse) filter (where not isnan(pulse)) as mean_pulse,
    avg(resp_rate) filter (where not isnan(resp_rate)) as mean_resp_rate,
    avg(nbp_sys) filter (where not isnan(nbp_sys)) as mean_nbp_sys,
    avg(nbp_dia) filter (where not isnan(nbp_dia)) as mean_nbp_dia
  from vitals group by patient_no),
e as (select * from (select distinct * from patients) join m using (patient_no)),
u as (select patient_no, 'gender' as feature, cast(gender as double) as x from e
  union all select patient_no, 'age', cast(age as double) from e
  union all select patient_no, 'mean_temperature', mean_temperature from e
  union all select patient_no, 'mean_pulse', mean_pulse from e
  union all select patient_no, 'mean_resp_rate', mean_resp_rate from e
  union all select patient_no, 'mean_nbp_sys', mean_nbp_sys from e
  union all select patient_no, 'mean_nbp_dia', mean_nbp_dia from e),
st as (select feature, avg(x) as mu, stddev_pop(x) as sd from u group by feature)
select patient_no, feature, case when x is null then null when sd = 0 then 0.0 else (x - mu) / sd end as value
from u join st using (feature)
