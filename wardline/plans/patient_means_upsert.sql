-- The merged patient table: per patient, the means over its last-arrived reading versions.
with v as (select * from vitals where recorded_at is not null),
m as (select patient_no, recorded_at, max(loaded_at) as loaded_at from v group by all),
l as (select m.patient_no, m.recorded_at, max(v.temperature) as temperature, max(v.pulse) as pulse,
    max(v.resp_rate) as resp_rate, max(v.nbp_sys) as nbp_sys, max(v.nbp_dia) as nbp_dia
  from m join v on v.patient_no = m.patient_no and v.recorded_at = m.recorded_at and v.loaded_at = m.loaded_at
  group by m.patient_no, m.recorded_at),
last as (select patient_no, max(loaded_at) as last_loaded_at from v group by patient_no)
select l.patient_no, count(*) as readings,
  avg(temperature) filter (where not isnan(temperature)) as mean_temperature,
  avg(pulse) filter (where not isnan(pulse)) as mean_pulse,
  avg(resp_rate) filter (where not isnan(resp_rate)) as mean_resp_rate,
  avg(nbp_sys) filter (where not isnan(nbp_sys)) as mean_nbp_sys,
  avg(nbp_dia) filter (where not isnan(nbp_dia)) as mean_nbp_dia,
  last.last_loaded_at
from l join last on l.patient_no = last.patient_no
group by l.patient_no, last.last_loaded_at
