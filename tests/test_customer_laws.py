"""Contacts, customers, pseudonymized shoppers and behaviour profiles on small hand-built tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from basketry.operators.profiles import assign_profiles

# A made-up vocabulary for the tests; domains are reserved example names.
VOCAB = {
    "en_US": {"first_name": ["Ann", "Bob", "Zoë"], "last_name": ["Smith", "O'Neil"],
              "email_domain": ["example.com", "example.org"], "phone_pattern": ["+1-555-01##", "(555) ###-####"]},
    "de_DE": {"first_name": ["Jürgen", "Käthe"], "last_name": ["Groß"],
              "email_domain": ["example.net"], "phone_pattern": ["+49 30 ######"]},
}


@pytest.fixture(scope="module")
def vocab(spark):
    rows = [(loc, kind, i, v) for loc, kinds in VOCAB.items() for kind, vals in kinds.items()
            for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "locale string, kind string, idx int, value string")


def pattern_regex(p):
    return "^" + "".join(r"\d" if c == "#" else re.escape(c) for c in p) + "$"


def check_contact(locale, first, last, email, phone):
    words = VOCAB[locale]
    assert first in words["first_name"] and last in words["last_name"]
    local, domain = email.split("@")
    assert domain in words["email_domain"]
    assert re.fullmatch(r"[a-z0-9]+(\.[a-z0-9]+)*", local)
    assert any(re.match(pattern_regex(p), phone) for p in words["phone_pattern"])


def test_assign_profiles_draws_menu_options(spark):
    menus = [("p_buy_by_year", 0, [0.01, 0.02]), ("p_buy_by_year", 1, [0.05]),
             ("p_close_day", 0, [0.001]), ("p_close_day", 1, [0.002]),
             ("p_invoice_by_nth", 0, [1.0, 0.1]), ("p_device_by_nth", 0, [0.9, 0.0]),
             ("refill_count_probs", 0, [1.0, 2.0]), ("refill_count_probs", 1, [3.0]),
             ("p_accessory_invoice", 0, [0.05]), ("p_spare_part_invoice", 0, [0.0]),
             ("p_spare_part_invoice", 1, [0.1]),
             # A repeated menu row is the same option.
             ("p_spare_part_invoice", 1, [0.1])]
    menu_df = spark.createDataFrame(menus, "param string, option_idx int, option_values array<double>")
    shoppers = spark.createDataFrame([(i, dt.date(2020, 1, 1) if i % 7 else None) for i in range(1, 201)],
                                     "shopper_id bigint, signup_date date")
    rows = assign_profiles(shoppers, menu_df, 6).collect()
    assert len(rows) == 200
    options = {}
    for p, _, v in menus:
        options.setdefault(p, []).append(v)
    seen = {p: set() for p in options}
    for r in rows:
        assert r.p_refill_invoice == 0.95 and r.stop_invoices_on_lost_day is True
        assert (r.start_date is None) == (r.shopper_id % 7 == 0)
        for p, vals in options.items():
            value = getattr(r, p)
            value = list(value) if isinstance(value, list) else [value]
            assert value in vals
            seen[p].add(tuple(value))
    assert all(len(seen[p]) == len({tuple(v) for v in vals}) for p, vals in options.items())
