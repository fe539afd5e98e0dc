"""Small hand-built raw tables for tests."""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import LANDING_SCHEMA, RAW_SCHEMA

T1 = dt.datetime(2011, 3, 1, 9, 0)
T2 = dt.datetime(2011, 3, 2, 10, 0)
T3 = dt.datetime(2011, 3, 4, 11, 0)
T4 = dt.datetime(2011, 3, 5, 12, 0)
LOAD_A = dt.datetime(2024, 1, 1, 2, 0)
LOAD_B = dt.datetime(2024, 1, 2, 2, 0)
FILE = "golden.xlsx"


def raw_row(invoice, code, desc, qty, when, price, customer, country, load, row, file=FILE):
    return (invoice, code, desc, qty, when, price, customer, country, load, file, row, load.date())


# Eleven raw lines that pin down staging and mart semantics: ties, reloads,
# padded keys, guests, fees, missing keys and all-NULL sums.
GOLDEN = [
    raw_row("100", "A1", "red mug", 2, T1, 1.5, "7.0", "france", LOAD_A, 2),
    raw_row("100", "A1", " red mug ", 3, T1, 1.5, "7.0", "france", LOAD_A, 3),
    raw_row("100", "B2", None, 1, T1, 4.0, "7.0", "france", LOAD_A, 4),
    raw_row("100", "B2", None, 1, T1, 4.0, "7.0", "france", LOAD_B, 4),
    raw_row("101", "B2", "blue jar", 5, T2, 4.0, "7.0", "spain", LOAD_A, 5),
    raw_row("101", "B2 ", "blue jar", 1, T2, 4.0, "7.0", "spain", LOAD_A, 6),
    raw_row("C102", "A1", "red mug", -1, T2, 1.5, None, "france", LOAD_A, 7),
    raw_row("103", "POST", "postage", 1, T3, 0.0, "10.05", "italy", LOAD_A, 8),
    raw_row("103", None, "loose item", 2, T3, 2.5, "9.0", "italy", LOAD_A, 9),
    raw_row(None, "C3", "manual pump", 0, T3, 1.0, "9.0", "italy", LOAD_A, 10),
    raw_row("104", "C3", "pump", None, T4, 1.0, "9.0", "austria", LOAD_A, 11),
]


def golden_raw(spark):
    return spark.createDataFrame(GOLDEN, RAW_SCHEMA)


def landing_row(file, row, arrived, invoice, code, desc, qty, when, price, customer="12.0", country="france"):
    return (file, row, arrived, invoice, code, desc, qty, when, price, customer, country)


def landing_frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)
