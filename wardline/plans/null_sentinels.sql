-- List cells with every 'none' spelling (NULL, '', ' ', any cell containing '0') turned into NULL.
select patient_no,
  case when comorbidities is null or comorbidities in ('', ' ') or contains(comorbidities, '0') then null else comorbidities end as comorbidities,
  case when antibiotics is null or antibiotics in ('', ' ') or contains(antibiotics, '0') then null else antibiotics end as antibiotics,
  case when bacteria is null or bacteria in ('', ' ') or contains(bacteria, '0') then null else bacteria end as bacteria
from (select distinct * from patients)
