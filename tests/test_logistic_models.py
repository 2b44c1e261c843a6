"""Which of the logistic models are fitted for what."""

from wardline.plans import evaluate, logistic


def test_the_model_of_all_features_is_fitted_alone(spark, small, monkeypatch):
    fitted, fit = [], logistic.lr.fit_lockstep

    def counted(rows, specs, *rest, **options):
        fitted.append(len(specs))
        return fit(rows, specs, *rest, **options)

    monkeypatch.setattr(logistic.lr, "fit_lockstep", counted)
    state = logistic.LogisticState(*evaluate.complete_training(spark, small), iterations=3)
    assert len(state.full_weights) == state.layout.size
    assert fitted == [1]
