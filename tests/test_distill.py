"""The distilled sentiment classifier: quality on unseen headlines, saving and loading."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickerflow.operators import distill
from tickerflow.plans import jobs
from tickerflow.session import run_dir
from tickerflow.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark):
    tables = os.path.join(data_root(), "sf0.1")
    folder = os.path.join(run_dir(spark, "distill-test"), "model")
    return tables, folder, jobs.distill_sentiment_model(spark, tables, folder).collect()


def test_beats_the_commonest_label_on_unseen_headlines(spark, trained):
    tables, _, rows = trained
    raw = read_table(spark, tables, "raw_news")
    training, test = distill.split_by_landing(distill.scored_articles(raw), raw)
    assert {r.article_id for r in rows} == {r.article_id for r in test.select("article_id").collect()}
    seen = {r.headline for r in training.select("headline").collect()}
    unseen = [r for r in rows if r.headline not in seen]
    right = sum(r.sentiment == r.predicted for r in unseen) / len(unseen)
    commonest = Counter(r.sentiment for r in unseen).most_common(1)[0][1] / len(unseen)
    print(len(unseen), right, commonest)
    assert len(unseen) > 50 and right >= commonest + 0.2
    assert all(1 / 3 <= r.confidence <= 1 for r in rows)
    by_headline = {}
    assert all(by_headline.setdefault(r.headline, r.predicted) == r.predicted for r in rows)


def test_scoring_jobs_load_the_saved_model(spark, trained):
    tables, folder, rows = trained
    scored = jobs.enrich_headlines(spark, os.path.join(data_root(), "sf0.001"), folder)
    assert len(scored.columns) == 8 and {r.sentiment for r in scored.collect()} == set(distill.LABELS)


def test_odd_tables(spark, odd_dir):
    rows = jobs.distill_sentiment_model(spark, odd_dir).collect()
    assert rows and len({r.article_id for r in rows}) == len(rows)
    raw = read_table(spark, odd_dir, "raw_news").filter(F.lower("sentiment") == "neutral").limit(3)
    assert distill.train_classifier(distill.scored_articles(raw)).stages[-1].numClasses == 3
