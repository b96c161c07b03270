"""Tests for the invariants, distributions and reproducibility of synthetic tables."""

import math
from datetime import date
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sendscope.jobs import get_all_jobs
from sendscope.schemas import CAMPAIGNS, CONTACTS, PROSPECTS
from sendscope.sources.catalog import Namespace
from tests.building import table
from tests.comparing import collect_sorted_rows

QUARTER_WEIGHTS = dict.fromkeys(range(4), 1)

# Expected categories and weights for synthetic tables, defined independently of the library's.
INDUSTRIES = (
    "Advertising, Agriculture, Automotive, Banking, Biotechnology, Chemical, Construction,"
    " Consulting, Consumer Goods, Education"
).split(", ")
DEPARTMENTS = (
    "Human Resources, Finance, Marketing, Sales, Operations, Customer Service,"
    " Information Technology, Research and Development, Product Management, Legal"
).split(", ")
SOURCE_WEIGHTS = {"web": 60, "market": 15, "event": 15, "referral": 10}
DEVICE_WEIGHTS = {
    "Desktop": 30,
    "Laptop": 15,
    "E-reader": 15,
    "Mobile": 10,
    "Tablet": 10,
    "Smart TV": 10,
    "Gaming Console": 10,
}
CTA_WEIGHTS = {"text": 10, "link": 10, "image": 10, "video": 60, "button": 10}


@pytest.fixture(scope="module")
def contacts(spark):
    """Return 400 non-contiguous contact IDs with increasing gaps between them."""
    return spark.range(400).select((F.col("id") * F.col("id")).alias("contact_id"))


def get_contact_quarter(contact_id):
    return math.isqrt(contact_id) // 100


def make_campaigns(spark, count, mailing_list, end_date=date(2024, 3, 31)):
    row = {
        "start_date": date(2024, 3, 1),
        "end_date": end_date,
        "mailing_list": mailing_list,
    }
    return table(
        spark, CAMPAIGNS, [{"campaign_id": key, **row} for key in range(count)]
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in get_all_jobs()
        if name.startswith(("gen_", "mask_", "sample_", "ab_split_"))
    ],
)
def test_output_is_deterministic_across_partition_counts(
    spark, sample, configure, name
):
    job = get_all_jobs()[name]
    data_dir = sample("sf0.001").folder
    configure(
        {"spark.sql.shuffle.partitions": 1, "spark.sql.leafNodeDefaultParallelism": 1}
    )
    expected = collect_sorted_rows(job(spark, data_dir))
    configure(
        {"spark.sql.shuffle.partitions": 7, "spark.sql.leafNodeDefaultParallelism": 7}
    )
    assert expected and repr(collect_sorted_rows(job(spark, data_dir))) == repr(
        expected
    )
