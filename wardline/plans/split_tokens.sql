-- Every comma piece of every non-NULL raw list cell with its 0-based position.
with p as (select distinct * from patients),
cells as (
  select patient_no, 'comorbidities' as list_column, comorbidities as cell from p
  union all select patient_no, 'antibiotics', antibiotics from p
  union all select patient_no, 'bacteria', bacteria from p),
l as (select patient_no, list_column, string_split(cell, ',') as parts from cells where cell is not null),
e as (select patient_no, list_column, parts, unnest(range(len(parts))) as position from l)
select patient_no, list_column, cast(position as integer) as position, parts[position + 1] as token from e
