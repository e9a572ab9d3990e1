import itertools
from decimal import Decimal

import numpy as np

from builders import equipment
from fleetpulse.plans.fluid_effect import fluid_effect_interval, run_fluid_effect_interval


def rates_and_register(spark, machines):
    """Made-up machines: (fluid, anomaly rate)."""
    names = [f"M{i:03}" for i in range(len(machines))]
    rates = spark.createDataFrame(
        [(name, None if rate is None else Decimal(str(rate))) for name, (_, rate) in zip(names, machines)],
        "machine_id string, anomaly_rate decimal(5,4)",
    )
    return rates, equipment(spark, [(name, None, None, fluid, None, None) for name, (fluid, _) in zip(names, machines)])


def test_limits_enclose_the_middle_of_all_draws(spark):
    mineral, other = [0.01, 0.02, 0.02, 0.05], [0.03, 0.08, 0.03, 0.06]
    machines = [("mineral_oil", r) for r in mineral] + [("synthetic", r) for r in other]
    machines += [("synthetic", None), (None, 0.5), ("rare", 0.1)]
    found = {row.fluid_type: row for row in fluid_effect_interval(*rates_and_register(spark, machines)).collect()}
    assert set(found) == {"synthetic", "rare"}
    row = found["synthetic"]
    assert (row.machines, row.mineral_machines) == (4, 4) and abs(row.difference - 0.025) < 1e-9
    means = [np.array([np.mean(draw) for draw in itertools.product(group, repeat=4)]) for group in (other, mineral)]
    every = np.round(means[0][:, None] - means[1][None, :], 9).ravel()
    lower, upper = round(row.lower_limit, 9), round(row.upper_limit, 9)
    assert (every < lower).mean() <= 0.035 and (every <= lower).mean() >= 0.015
    assert (every > upper).mean() <= 0.035 and (every >= upper).mean() >= 0.015


def test_no_mineral_oil_and_no_machines(spark):
    row = fluid_effect_interval(*rates_and_register(spark, [("synthetic", 0.1)])).first()
    assert tuple(row) == ("synthetic", 1, 0, None, None, None)
    assert fluid_effect_interval(*rates_and_register(spark, [("mineral_oil", 0.1)])).count() == 0


def test_a_rerun_gives_the_same_limits(spark, sf001):
    first, second = (sorted(map(tuple, run_fluid_effect_interval(spark, sf001).collect())) for _ in range(2))
    assert first == second and first
