-- Antibiotic and bacteria lists after deleting digit runs, 'mg', ' g', any character before 'g', tabs, spaces.
select patient_no,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    coalesce(antibiotics, ''), '[0-9]+', '', 'g'), 'mg', '', 'g'), ' g', '', 'g'), '[^\n]g', '', 'g'), '\t', '', 'g'), ' ', '', 'g') as antibiotics,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    coalesce(bacteria, ''), '[0-9]+', '', 'g'), 'mg', '', 'g'), ' g', '', 'g'), '[^\n]g', '', 'g'), '\t', '', 'g'), ' ', '', 'g') as bacteria
from (select distinct * from patients)
