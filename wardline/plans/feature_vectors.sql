-- Each complete measured patient's features as one array in position order, beside its label.
with p as (select distinct * from patients),
c as (select patient_no, gender, age, target,
  case when bacteria is null or bacteria in ('', ' ') or contains(bacteria, '0') then null else bacteria end as bacteria,
  case when comorbidities is null or comorbidities in ('', ' ') or contains(comorbidities, '0') then null else comorbidities end as comorbidities,
  case when antibiotics is null or antibiotics in ('', ' ') or contains(antibiotics, '0') then null else antibiotics end as antibiotics
  from p),
m as (select patient_no,
    avg(temperature) filter (where not isnan(temperature)) as mean_temperature,
    avg(pulse) filter (where not isnan(pulse)) as mean_pulse,
    avg(resp_rate) filter (where not isnan(resp_rate)) as mean_resp_rate,
    avg(nbp_sys) filter (where not isnan(nbp_sys)) as mean_nbp_sys,
    avg(nbp_dia) filter (where not isnan(nbp_dia)) as mean_nbp_dia
  from vitals group by patient_no),
e as (select * from c join m using (patient_no)),
cells as (select patient_no, 'bacteria' as list_column, bacteria as cell from c
  union all select patient_no, 'comorbidities', comorbidities from c
  union all select patient_no, 'antibiotics', antibiotics from c),
l as (select patient_no, list_column, string_split(cell, ',') as parts from cells where cell is not null),
x as (select patient_no, list_column, parts, unnest(range(len(parts))) as pos from l),
t as (select patient_no, list_column, pos, parts[pos + 1] as token from x where parts[pos + 1] <> ''),
s as (select list_column, token, min(patient_no * 100000 + pos) as first_seen from t group by all),
v as (select list_column, token, row_number() over (partition by list_column order by first_seen) - 1 as idx,
  case list_column when 'bacteria' then 0 when 'comorbidities' then 1 else 2 end as block from s),
sizes as (select block, count(*) as n from v group by block),
f as (select v.*, 7 + coalesce((select sum(n) from sizes where sizes.block < v.block), 0) + idx as position from v),
ft as (select patient_no, 0 as position, 'gender' as feature, cast(gender as double) as value, target from e
union all select patient_no, 1, 'age', cast(age as double), target from e
union all select patient_no, 2, 'mean_temperature', mean_temperature, target from e
union all select patient_no, 3, 'mean_pulse', mean_pulse, target from e
union all select patient_no, 4, 'mean_resp_rate', mean_resp_rate, target from e
union all select patient_no, 5, 'mean_nbp_sys', mean_nbp_sys, target from e
union all select patient_no, 6, 'mean_nbp_dia', mean_nbp_dia, target from e
union all
select e.patient_no, cast(f.position as integer), f.list_column || '=' || f.token,
  case when (case f.list_column when 'bacteria' then e.bacteria when 'comorbidities' then e.comorbidities else e.antibiotics end) = f.token
    then 1.0 else 0.0 end, e.target
from e cross join f
)
select patient_no, list(value order by position) as features, target from ft
group by patient_no, target having count(value) = count(*)
