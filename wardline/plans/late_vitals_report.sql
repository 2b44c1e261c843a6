-- Per UTC day of measurement: readings, readings loaded more than 24 hours later, worst delay in hours.
select cast(recorded_at as date) as day, cast(count(*) as bigint) as readings,
  cast(count(*) filter (where epoch_us(loaded_at) - epoch_us(recorded_at) > 86400000000) as bigint) as late,
  max(epoch_us(loaded_at) - epoch_us(recorded_at)) / 3600000000.0 as max_delay_hours
from vitals where recorded_at is not null group by 1
