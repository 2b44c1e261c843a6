-- ROC area of naive Bayes 0/1 predictions over its own training rows: (TPR + TNR) / 2.
with nb as (
  with m as (select patient_no,
      avg(temperature) filter (where not isnan(temperature)) as mean_temperature,
      avg(pulse) filter (where not isnan(pulse)) as mean_pulse,
      avg(resp_rate) filter (where not isnan(resp_rate)) as mean_resp_rate,
      avg(nbp_sys) filter (where not isnan(nbp_sys)) as mean_nbp_sys,
      avg(nbp_dia) filter (where not isnan(nbp_dia)) as mean_nbp_dia
    from vitals group by patient_no),
  e as (select * from (select distinct * from patients) join m using (patient_no)
        where mean_temperature is not null and mean_pulse is not null and mean_resp_rate is not null
          and mean_nbp_sys is not null and mean_nbp_dia is not null),
  u as (select patient_no, target, 0 as j, cast(gender as double) as x from e
    union all select patient_no, target, 1, cast(age as double) from e
    union all select patient_no, target, 2, mean_temperature from e
    union all select patient_no, target, 3, mean_pulse from e
    union all select patient_no, target, 4, mean_resp_rate from e
    union all select patient_no, target, 5, mean_nbp_sys from e
    union all select patient_no, target, 6, mean_nbp_dia from e),
  n as (select count(*) as n from e),
  pri as (select target as cls, count(*) / (select n from n) as prior from e group by target),
  eps as (select 1e-9 * max(v) as eps from (select j, var_pop(x) as v from u group by j)),
  st as (select target as cls, j, avg(x) as mu, var_pop(x) + (select eps from eps) as v from u group by target, j),
  sc as (select u.patient_no, st.cls, ln(any_value(pri.prior)) + sum(-0.5 * ln(2 * pi() * st.v) - (u.x - st.mu) * (u.x - st.mu) / (2 * st.v)) as s
         from u join st using (j) join pri on pri.cls = st.cls group by u.patient_no, st.cls),
  w as (select patient_no, max(s) filter (where cls = 1) as s1, max(s) filter (where cls = 0) as s0, max(s) as top from sc group by patient_no)
  select patient_no,
    coalesce(exp(s1 - top) / (coalesce(exp(s1 - top), 0) + coalesce(exp(s0 - top), 0)), 0.0) as prob_1,
    case when s1 > s0 or (s0 is null and s1 is not null) then 1 else 0 end as prediction
  from w
  
), j as (select nb.prediction, p.target from nb join (select distinct patient_no, target from patients) p using (patient_no)),
a as (select count(*) filter (where target = 1 and prediction = 1) as tp, count(*) filter (where target = 1) as P,
             count(*) filter (where target <> 1 and prediction <> 1) as tn, count(*) filter (where target <> 1) as N from j)
select case when P > 0 and N > 0 then (tp / P + tn / N) / 2 end as auc,
       case when P > 0 and N > 0 then tp / P end as tpr,
       case when P > 0 and N > 0 then tn / N end as tnr from a
