-- Per measure: NULL, NaN and valid counts and the range and mean of valid values.
with u as (
  select 'temperature' as measure, temperature as x from vitals
  union all select 'pulse', pulse from vitals
  union all select 'resp_rate', resp_rate from vitals
  union all select 'nbp_sys', nbp_sys from vitals
  union all select 'nbp_dia', nbp_dia from vitals)
select measure, cast(count(*) as bigint) as rows, cast(count(*) filter (where x is null) as bigint) as nulls,
  cast(count(*) filter (where isnan(x)) as bigint) as nans, cast(count(*) filter (where not isnan(x)) as bigint) as valid,
  min(x) filter (where not isnan(x)) as min, max(x) filter (where not isnan(x)) as max, avg(x) filter (where not isnan(x)) as mean
from u group by measure
