-- Groups of identical readings (NULL = NULL, NaN = NaN) with their sizes.
select patient_no, recorded_at, temperature, pulse, resp_rate, nbp_sys, nbp_dia, loaded_at, cast(count(*) as bigint) as copies
from vitals group by all
