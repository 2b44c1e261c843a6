-- Trapezoid ROC area of mean temperature as a score for the label (ties count one half).
with m as (select patient_no, avg(temperature) filter (where not isnan(temperature)) as score from vitals group by patient_no),
e as (select p.target, m.score from (select distinct * from patients) p join m using (patient_no) where m.score is not null),
tot as (select count(*) filter (where target = 1) as P, count(*) filter (where target <> 1) as N from e),
pairs as (select sum(case when a.score > b.score then 1.0 when a.score = b.score then 0.5 else 0 end) as w
          from e a join e b on a.target = 1 and b.target <> 1)
select case when P > 0 and N > 0 then w / (P * N) end as auc, cast(P as bigint) as positives, cast(N as bigint) as negatives from tot, pairs
