-- The last-arrived version of each (patient_no, recorded_at) reading.
with v as (select * from vitals where recorded_at is not null),
m as (select patient_no, recorded_at, max(loaded_at) as loaded_at, count(*) as versions from v group by all)
select m.patient_no, m.recorded_at, max(v.temperature) as temperature, max(v.pulse) as pulse, max(v.resp_rate) as resp_rate,
  max(v.nbp_sys) as nbp_sys, max(v.nbp_dia) as nbp_dia, m.loaded_at, cast(m.versions as bigint) as versions
from m join v on v.patient_no = m.patient_no and v.recorded_at = m.recorded_at and v.loaded_at = m.loaded_at
group by m.patient_no, m.recorded_at, m.loaded_at, m.versions
