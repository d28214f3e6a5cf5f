"""The premium forecast equals a direct least-squares fit and beats a flat forecast on held-out
months of a seasonal series."""

from __future__ import annotations

import numpy as np

from permitlake.plans.forecast import forecast_premiums


def month_index(date_id):
    return (date_id // 100) * 12 + date_id % 100 - 1


def series_rows():
    # Made-up monthly premiums: a trend, a yearly season and some noise, for two categories.
    rng = np.random.default_rng(3)
    rows = []
    for code, base, slope in (("Category A", 50000.0, 120.0), ("Category B", 80000.0, -40.0)):
        for k in range(60):
            year, month = 2019 + k // 12, k % 12 + 1
            season = 3000.0 * np.sin(2 * np.pi * (month - 1) / 12)
            rows.append((code, year * 100 + month, float(base + slope * k + season + rng.normal(0, 200))))
    return rows


def direct_fit(rows, horizon):
    out = {}
    for code in sorted({r[0] for r in rows}):
        pts = [(month_index(d), y, d % 100) for c, d, y in rows if c == code]
        t = np.array([p[0] for p in pts], float)
        y = np.array([p[1] for p in pts], float)
        b, a = np.polyfit(t, y, 1)
        resid = {}
        for (ti, yi, m) in pts:
            resid.setdefault(m, []).append(yi - a - b * ti)
        last = int(t.max())
        for h in range(1, horizon + 1):
            ti = last + h
            m = ti % 12 + 1
            out[(code, (ti // 12) * 100 + m)] = a + b * ti + float(np.mean(resid.get(m, [0.0])))
    return out


def test_forecast_equals_direct_fit(spark):
    rows = series_rows()
    df = spark.createDataFrame(rows, "category_code string, date_id int, y double")
    got = {(r.category_code, r.date_id): r.forecast_premium
           for r in forecast_premiums(df, 12).collect()}
    expected = direct_fit(rows, 12)
    assert got.keys() == expected.keys()
    for k in got:
        assert abs(got[k] - expected[k]) < 1e-6 * abs(expected[k])


def test_forecast_beats_flat_on_held_out_year(spark):
    rows = series_rows()
    train = [r for r in rows if r[1] < 202301]
    test = {(r[0], r[1]): r[2] for r in rows if r[1] >= 202301}
    df = spark.createDataFrame(train, "category_code string, date_id int, y double")
    got = {(r.category_code, r.date_id): r.forecast_premium
           for r in forecast_premiums(df, 12).collect()}
    last = {c: [y for cc, d, y in train if cc == c][-1] for c in ("Category A", "Category B")}
    model_err = np.mean([abs(got[k] - v) for k, v in test.items()])
    flat_err = np.mean([abs(last[k[0]] - v) for k, v in test.items()])
    assert model_err < 0.5 * flat_err
