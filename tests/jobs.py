"""Find a job function by name across the plan modules."""

from shelfcast.plans import features, feeds, forecasting, hierarchy, insights, models, profiling, scoring, stress

MODULES = (features, feeds, forecasting, hierarchy, insights, models, profiling, scoring, stress)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)
