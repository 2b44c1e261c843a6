-- ROC points of mean temperature, distinct scores descending, collinear points dropped, (0, 0) first.
with m as (select patient_no, avg(temperature) filter (where not isnan(temperature)) as score from vitals group by patient_no),
e as (select p.target, m.score from (select distinct * from patients) p join m using (patient_no) where m.score is not null),
tot as (select count(*) filter (where target = 1) as P, count(*) filter (where target <> 1) as N from e),
s as (select score, count(*) filter (where target = 1) as pos, count(*) filter (where target <> 1) as neg from e group by score),
c as (select score, pos, neg, sum(pos) over (order by score desc) as tp, sum(neg) over (order by score desc) as fp,
        row_number() over (order by score desc) as i,
        lead(pos) over (order by score desc) as npos, lead(neg) over (order by score desc) as nneg,
        count(*) over () as cnt from s),
k as (select * from c where i = 1 or i = cnt or pos <> npos or neg <> nneg)
select 0 as point, cast(null as double) as threshold, 0.0 as fpr, 0.0 as tpr from tot where P > 0 and N > 0
union all
select cast(row_number() over (order by score desc) as integer), score, fp / N, tp / P from k, tot where P > 0 and N > 0
