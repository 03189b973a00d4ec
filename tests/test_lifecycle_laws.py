"""Loss day, active days, invoices per day and expected activity against plain day-by-day loops."""

import datetime as dt
import hashlib
import itertools
import math
import operator

import pytest
from pyspark.sql import functions as F

from basketry.functions.arrays import array_total, position_among, weight_marks, weighted_position
from basketry.plans import reports

SEED = 42
END = dt.date(2016, 6, 30)
PROFILE_SCHEMA = ("shopper_id bigint, start_date date, p_buy_by_year array<double>, p_close_day double, "
                  "p_invoice_by_nth array<double>, p_device_by_nth array<double>, refill_count_probs array<double>, "
                  "p_refill_invoice double, p_accessory_invoice double, p_spare_part_invoice double, "
                  "stop_invoices_on_lost_day boolean")


def u_py(tag, *keys, seed=SEED):
    """The keyed draw, computed with hashlib: 52 bits of md5 over 'seed|tag|keys'."""
    text = "|".join([str(seed), tag] + [str(k) for k in keys])
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / 2 ** 52


def profile(i, start, buy, close, invoice_by_nth, stop=True):
    return (i, start, buy, close, invoice_by_nth, [0.5], [1.0], 1.0, 0.0, 0.0, stop)


PROFILES = [
    profile(1, dt.date(2015, 1, 1), [0.05, 0.2], 0.001, [1.0, 0.5, 0.2]),
    profile(2, dt.date(2015, 3, 31), [0.3], 0.01, [1.0, 0.9], stop=False),
    profile(3, dt.date(2016, 6, 30), [0.5], 0.0, [1.0]),             # starts on the end date, never lost
    profile(4, dt.date(2015, 7, 15), [0.2, 0.1], 1.0, [1.0]),        # lost on the first day
    profile(5, dt.date(2015, 7, 15), [0.2], 1.0, [1.0], stop=False),  # lost on the first day, sells that day
    profile(6, dt.date(2015, 12, 1), [1.0], 0.0, [1.0]),              # 50 invoices every day
    profile(7, dt.date(2015, 12, 1), [1.0], 0.0, [1.0, 0.0]),         # at most one invoice a day
    profile(8, dt.date(2015, 2, 10), [0.02, 0.4, 0.0], 0.5, [2.0, 0.3]),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.createDataFrame(PROFILES, PROFILE_SCHEMA)


def months(d):
    return d.year * 12 + d.month


def rate_on(p, day):
    year = (months(day) - months(p[1])) // 12
    sched = p[2]
    return sched[min(max(year, 0), len(sched) - 1)]


def qs(rate, mult):
    return [min(max(rate * mult[min(j, len(mult) - 1)], 0.0), 1.0) for j in range(50)]


def last_active(p):
    span = (END - p[1]).days
    close, stop = p[3], p[10]
    if close >= 1:
        loss = 0
    elif close <= 0:
        loss = None
    else:
        loss = math.floor(math.log1p(-u_py("loss", p[0])) / math.log1p(-close))
    offset = span if loss is None else min(span, loss - 1 if stop else loss)
    return loss, (p[1] + dt.timedelta(days=offset) if offset >= 0 else None)


def days_of_visits(p, year, n, q):
    """Days of a tenure year with a visit, from one stretch of time after the other."""
    pace, days, stretch = -math.log(1 - q), set(), 0
    while stretch < n * pace:
        u, visits, chance = u_py("visits", p[0], year, stretch), 0, math.exp(-1)
        at_most = chance
        while at_most <= u and visits < 18:
            visits += 1
            chance /= visits
            at_most += chance
        days |= {math.floor((stretch + u_py("visit", p[0], year, stretch, i)) / pace) for i in range(1, visits + 1)}
        stretch += 1
    return {d for d in days if d < n}


def walk_invoices(p):
    """Year by year: the days with an invoice, then attempts while the running product stays above the day's draw."""
    out = {}
    _, last = last_active(p)
    years = {}
    for t in range((last - p[1]).days + 1 if last else 0):
        day = p[1] + dt.timedelta(days=t)
        years.setdefault(((day.year - p[1].year) * 12 + day.month - p[1].month) // 12, []).append(t)
    for year, offsets in years.items():
        products = list(itertools.accumulate(qs(rate_on(p, p[1] + dt.timedelta(days=offsets[0])), p[4]), operator.mul))
        q = products[0]
        if q > 0.5:
            days = [t for t in offsets if u_py("buys", p[0], t) < q]
        else:
            days = [offsets[0] + d for d in days_of_visits(p, year, len(offsets), q)] if q else []
        for t in days:
            u = u_py("invoices", p[0], t) * q
            out[(p[0], p[1] + dt.timedelta(days=t))] = sum(x > u for x in products)
    return out


def expected_py(p):
    span = (END - p[1]).days
    close = min(max(p[3], 0.0), 1.0)
    c = 1 if p[10] else 0
    days = invoices = 0.0
    for t in range(span + 1):
        alive = (1 - close) ** (t + c)
        prods, prod = 0.0, 1.0
        for q in qs(rate_on(p, p[1] + dt.timedelta(days=t)), p[4]):
            prod *= q
            prods += prod
        days += alive
        invoices += alive * prods
    return days, invoices, 1 - (1 - close) ** (span + 1)


def test_activity_parity_ratio(spark, profiles):
    lines = spark.createDataFrame(
        [(1, "1-20150101-000001"), (1, "1-20150101-000001"), (1, "1-20150105-000002"), (4, "4-20150715-000001"),
         (99, "99-20150101-000001")],
        "customer_id bigint, invoice_id string")
    got = {r.shopper_id: r for r in reports.activity_parity_check(profiles, lines, END).collect()}
    assert got.keys() == {p[0] for p in PROFILES}
    assert got[1].observed_invoices == 2
    assert got[1].ratio == pytest.approx(2 / got[1].expected_invoices)
    assert got[4].expected_invoices == 0 and got[4].ratio is None and got[4].observed_invoices == 1
    assert got[3].observed_invoices == 0 and got[3].ratio == 0.0


WEIGHTED = [
    ([2.0, 1.0, 1.0], 0.0, 1), ([2.0, 1.0, 1.0], 0.5, 1), ([2.0, 1.0, 1.0], 0.6, 2), ([2.0, 1.0, 1.0], 0.9, 3),
    ([0.0, 1.0], 0.0, 1), ([0.0, 1.0], 0.01, 2), ([1.0, 0.0, 1.0], 0.5, 1), ([1.0, 0.0, 1.0], 0.51, 3),
    ([], 0.3, None), ([0.0, 0.0], 0.3, None), ([-1.0, 0.5], 0.3, None),
]


@pytest.mark.parametrize("weights,u,want", WEIGHTED)
def test_weighted_position(spark, weights, u, want):
    df = spark.createDataFrame([(weights, u)], "w array<double>, u double")
    assert df.select(weighted_position("w", "u").alias("k")).first().k == want


def test_positions_among_marks_are_weighted_positions(spark):
    rows = [(w, u) for w, u, _ in WEIGHTED] + [([3.0, -2.0, 1.5, 0.5], i / 16) for i in range(16)]
    df = spark.createDataFrame(rows, "w array<double>, u double").select(
        weighted_position("w", "u").alias("want"), position_among(weight_marks("w"), F.col("u") * array_total("w")).alias("got"))
    assert all(r.want == r.got for r in df.collect())
