-- Labelled patients inner-joined to their per-patient vital-sign means.
with m as (
  select patient_no,
    avg(temperature) filter (where not isnan(temperature)) as mean_temperature,
    avg(pulse) filter (where not isnan(pulse)) as mean_pulse,
    avg(resp_rate) filter (where not isnan(resp_rate)) as mean_resp_rate,
    avg(nbp_sys) filter (where not isnan(nbp_sys)) as mean_nbp_sys,
    avg(nbp_dia) filter (where not isnan(nbp_dia)) as mean_nbp_dia
  from vitals group by patient_no)
select p.patient_no, p.gender, p.age, m.mean_temperature, m.mean_pulse, m.mean_resp_rate, m.mean_nbp_sys, m.mean_nbp_dia, p.target
from (select distinct * from patients) p join m using (patient_no)
