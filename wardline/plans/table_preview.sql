-- The five smallest chart numbers with their columns and the table's row and column counts.
select *, (select count(*) from patients) as total_rows, 7 as total_columns
from (select distinct * from patients) order by patient_no limit 5
