"""Tests that trained models meet quality thresholds on held-out data without label leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest

from searchlens.models import query_classifier, reranker, topics
from searchlens.models.logistic import LogisticModel
from searchlens.plans import learning, log_reports_sql, review
from searchlens.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_report_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    write_tables,
)


def test_classifier_outperforms_majority_class_baseline(spark, sample_dir, out):
    predictions = {
        query: label
        for query, label, _ in collect_rows(
            learning.train_query_classifier(spark, sample_dir, out)
        )
    }
    held_out = [
        (query, label)
        for query, label, split in read_table_rows(sample_dir, "query_labels")
        if split == "test"
    ]
    accuracy = fmean(predictions[query] == label for query, label in held_out)
    assert (
        accuracy
        > max(Counter(label for _, label in held_out).values()) / len(held_out) + 0.45
    )
    assert float(
        read_report_rows(out, "classifier_accuracy")[0]["accuracy"]
    ) == pytest.approx(accuracy)


def test_every_query_gets_a_training_class_and_daily_mix_matches_predictions(
    spark, awkward, awkward_dir, out
):
    rows = collect_rows(learning.train_query_classifier(spark, awkward_dir, out))
    predictions = {query: label for query, label, _ in rows}
    classes = {label for _, label, split in awkward["query_labels"] if split == "train"}
    queries = {row[3] for row in awkward["search_events"]} | {
        row[0] for row in awkward["query_labels"]
    }
    assert sorted(row[0] for row in rows) == sorted(
        query for query in queries if query and query.strip(" ")
    )
    assert set(predictions.values()) <= classes and all(
        0 <= confidence <= 1 for *_, confidence in rows
    )
    assert (
        predictions["cats"] == predictions["Cats"] == predictions[" cats"] == "entity"
    )

    searches = [
        (row[5].date(), predictions[row[3]])
        for row in awkward["search_events"]
        if row[5] and row[3] in predictions
    ]
    counts = Counter(searches)
    day_totals = Counter(day for day, _ in searches)
    class_totals = Counter(label for _, label in searches)
    expected = [
        (
            day,
            label,
            n,
            counts[day, label],
            counts[day, label] / n,
            counts[day, label] / n - class_totals[label] / len(searches),
        )
        for day, n in day_totals.items()
        for label in classes
    ]
    for model_dir in (None, out):
        assert_same_rows(
            learning.learned_class_mix(spark, awkward_dir, model_dir), expected
        )


def test_classifier_does_not_truncate_large_vocabulary(spark):
    labels = spark.range(270_000).selectExpr(
        "concat('w', id) AS query_norm", "string(id % 3) AS query_class"
    )
    model = query_classifier.QueryClassifier(
        *map(materialize, query_classifier.fit_classifier(labels))
    )
    predictions = query_classifier.classify(model, labels.select("query_norm"))
    assert (
        labels.join(predictions, "query_norm")
        .filter("query_class = predicted_class")
        .count()
        == 270_000
    )


def test_reranker_supports_many_sources_and_recovers_them_from_model(spark):
    sources = reranker.source_names(
        spark.range(600).selectExpr("concat('listed by ', id) AS source")
    )
    assert (
        len(sources) == 600
        and reranker.get_model_sources(
            LogisticModel(reranker.feature_names(sources), [], 0)
        )
        == sources
    )


def test_click_model_outperforms_baseline_ctr_on_held_out_searches(
    spark, sample_dir, out
):
    def log_loss(outcomes):
        return -fmean(
            math.log(prob if clicked else 1 - prob) for clicked, prob in outcomes
        )

    rows = collect_rows(learning.expected_click_model(spark, sample_dir, out))
    distinct_sql = f"(SELECT DISTINCT * FROM {log_reports_sql.DATED_SEARCHES})"
    [(baseline_ctr,)] = run_duckdb_query(
        sample_dir,
        f"SELECT avg(clicked::INT) FROM {distinct_sql} WHERE day < '2024-05-13'",
    )[1]
    held_out = run_duckdb_query(
        sample_dir,
        f"SELECT event_id, clicked::INT FROM {distinct_sql} WHERE day >= '2024-05-13'",
    )[1]
    assert_same_rows([row[:2] for row in rows], held_out)
    assert log_loss(row[1:] for row in rows) < 0.98 * log_loss(
        (row[1], baseline_ctr) for row in rows
    )
    assert sum(
        int(day["queries"]) for day in read_report_rows(out, "expected_ctr")
    ) == len(rows)


def test_held_out_clicks_do_not_leak_into_click_model(
    spark, awkward, awkward_dir, tmp_path
):
    split_date = date(2024, 3, 25)
    held_out_ids = {
        row[0]
        for row in awkward["search_events"]
        if row[5] and row[5].date() >= split_date
    }
    train_clicks = [
        row for row in awkward["click_events"] if row[0] not in held_out_ids
    ]
    masked_dir = write_tables(
        tmp_path, search_events=awkward["search_events"], click_events=train_clicks
    )
    full_probs, masked_probs = (
        dict(
            collect_rows(
                learning.expected_click_model(
                    spark, folder, train_before=split_date
                ).drop("has_click")
            )
        )
        for folder in (awkward_dir, masked_dir)
    )
    assert (
        full_probs
        and full_probs == pytest.approx(masked_probs)
        and all(0 < prob < 1 for prob in full_probs.values())
    )


def test_saved_click_model_reproduces_original_predictions(spark, awkward_dir, out):
    original = set(
        collect_rows(
            learning.expected_click_model(
                spark, awkward_dir, out, train_before=date(2024, 3, 25)
            )
        )
    )
    assert original and original < set(
        collect_rows(learning.apply_click_model(spark, awkward_dir, model_dir=out))
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_logistic_regression_returns_valid_probabilities(spark, label):
    examples = spark.range(5).selectExpr(
        "array(double(id)) AS features", f"{label} AS label"
    )
    model = LogisticModel.from_table(
        LogisticModel.fit(examples, "label", ["x"]).as_table(spark)
    )
    [(prob,)] = collect_rows(examples.select(model.probability()).distinct())
    assert 0 < prob < 1 and round(prob) == label


def group_rankings(rows):
    rankings = defaultdict(list)
    for query_id, _, doc_id in sorted(rows):
        rankings[query_id].append((doc_id, None))
    return rankings


def test_reranker_outperforms_each_source_on_test_claims(spark, sample_dir, out):
    test_ids = {
        row[0]
        for row in read_table_rows(sample_dir, "eval_queries")
        if row[2] == "test"
    }
    qrels = [row for row in read_table_rows(sample_dir, "qrels") if row[0] in test_ids]
    rankings = {
        "(reranked)": [
            row[:3]
            for row in collect_rows(learning.learned_reranker(spark, sample_dir, out))
        ]
    }
    for query_id, doc_id, rank, source in read_table_rows(sample_dir, "candidate_runs"):
        rankings.setdefault(source, []).append((query_id, rank, doc_id))
    mrr = {
        source: brute_force.mean_recall_and_rr(group_rankings(rows), qrels)[1]
        for source, rows in rankings.items()
    }
    assert {
        row["source"]: float(row["avg_mrr"])
        for row in read_report_rows(out, "reranker_quality")
    } == pytest.approx(mrr)
    assert mrr.pop("(reranked)") > max(mrr.values())


def test_reranker_ranks_only_input_candidates_without_label_leakage(
    spark, awkward, awkward_dir, tmp_path
):
    test_ids = {row[0] for row in awkward["eval_queries"] if row[2] == "test"}
    candidates = {row[:2] for row in awkward["candidate_runs"] if row[0] in test_ids}
    rows = sorted(collect_rows(learning.learned_reranker(spark, awkward_dir)))
    assert {(query_id, doc_id) for query_id, _, doc_id, _ in rows} <= candidates
    assert Counter(row[0] for row in rows) == {
        claim_id: min(n, 10)
        for claim_id, n in Counter(pair[0] for pair in candidates).items()
    }
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))

    masked_dir = write_tables(
        tmp_path,
        **awkward
        | {"qrels": [row for row in awkward["qrels"] if row[0] not in test_ids]},
    )
    assert sorted(collect_rows(learning.learned_reranker(spark, masked_dir))) == rows


def test_classifier_requires_at_least_one_class(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled queries"):
        learning.train_query_classifier(spark, empty_dir)


def test_click_model_warns_and_predicts_one_half_without_training_data(
    spark, awkward_dir, caplog
):
    predictions = learning.expected_click_model(
        spark, awkward_dir, train_before=date(2000, 1, 1)
    )
    assert {row.click_probability for row in predictions.collect()} == {0.5}
    assert "no training examples" in caplog.text


def test_consensus_matches_reference_expectation_maximization(
    spark, awkward, awkward_dir
):
    picks = {(row[0], row[2], row[3:5]) for row in awkward["judge_picks"]}
    votes_by_item = {
        (query_id, doc_id): {
            run: (query_id, doc_id, run) in picks
            for claim_id, _, run in picks
            if claim_id == query_id
        }
        for query_id, doc_id, *_ in awkward["judge_pools"]
    }
    posterior = {item: fmean(votes.values()) for item, votes in votes_by_item.items()}

    def compute_joint_probs(weights):
        prior = (1 + sum(weights.values())) / (2 + len(weights))
        total_weight = Counter()
        positive_weight = Counter()
        for item, votes in votes_by_item.items():
            for run, vote in votes.items():
                total_weight[run] += weights[item]
                positive_weight[run] += weights[item] * vote
        pick_rate = {
            run: (1 + positive_weight[run]) / (2 + total_weight[run])
            for run in total_weight
        }
        return {
            item: prior
            * math.prod(
                pick_rate[r] if vote else 1 - pick_rate[r] for r, vote in votes.items()
            )
            for item, votes in votes_by_item.items()
        }

    for _ in range(20):
        relevant, irrelevant = compute_joint_probs(posterior), compute_joint_probs(
            {item: 1 - p for item, p in posterior.items()}
        )
        posterior = {
            item: relevant[item] / (relevant[item] + irrelevant[item])
            for item in posterior
        }
    expected = [
        (*item, len(votes), sum(votes.values()), posterior[item])
        for item, votes in votes_by_item.items()
    ]
    assert_same_rows(review.judge_consensus_em(spark, awkward_dir), expected)


def test_recovers_synthetic_topics_despite_common_words_and_flags_ctr_drop(
    spark, tmp_path, out
):
    searches = []
    clicks = []
    expected_topics = defaultdict(set)
    for n in range(40):
        variant_counts = {
            f"thing{n}": 4,
            f"buy thing{n}": 2,
            f"How to fix Thing{n}?": 2,
            f"tihng{n}": 2,
        }
        expected_topics[f"thing{n}"] = set(variant_counts)
        for query, count in variant_counts.items():
            for day in ["03-01", "03-02"] * count:
                searches.append(
                    (len(searches), "u", None, query, query, at(f"{day} 10:00"))
                )
                if (n, day) != (7, "03-02"):
                    clicks.append((searches[-1][0], "u", None, f"page{n}", 1))
    searches += [
        (-1, None, None, "???", None, None),
        (-2, None, None, " ", None, None),
        (-3, None, None, None, None, None),
    ]
    source = write_tables(tmp_path, search_events=searches, click_events=clicks)

    summary = learning.query_topic_discovery(spark, source, out).collect()
    actual_topics = defaultdict(set)
    for query, _, topic, _ in read_table_rows(out, "query_topics"):
        actual_topics[topic].add(query)
    assert actual_topics == expected_topics | {topics.OTHER_TOPIC: {"???"}}
    assert sum(topic.n_searches for topic in summary) == len(searches) - 2
    assert [(topic.topic, topic.worst_day) for topic in summary if topic.worst_day] == [
        ("thing7", date(2024, 3, 2))
    ]


def test_long_chain_of_query_variants_converges_to_one_intent(spark):
    chain = [(f"w{n} w{n + 1}",) for n in range(25) for _ in range(n + 1)]
    empty_links = make_df(spark, "query_norm STRING, doc_id STRING, q_count BIGINT", [])
    result = topics.discover_topics(
        make_df(spark, "query_norm STRING", chain), empty_links
    )
    assert_same_rows(
        result.groupBy("topic", "need").count(), [("w24 w25", "w24 w25", 25)]
    )


def test_few_topics_cover_sample_log_and_predict_held_out_clicks(
    spark, data_dir, tmp_path, out
):
    folder = str(data_dir / "sf0.1")
    train_clicks_sql = "FROM click_events SEMI JOIN (FROM search_events WHERE ts < '2024-04-20') USING (event_id)"
    source = write_tables(
        tmp_path / "source", click_events=run_duckdb_query(folder, train_clicks_sql)[1]
    )
    (tmp_path / "source" / "search_events.parquet").symlink_to(
        f"{folder}/search_events.parquet"
    )
    sizes = dict(
        collect_rows(
            learning.query_topic_discovery(spark, source, out).select(
                "topic", "n_searches"
            )
        )
    )
    assert len(sizes) < 200 and max(sizes.values()) < 0.1 * sum(sizes.values())

    # Topics are fitted without the held-out clicks. A query's held-out clicks should still go mostly to its intent's
    # pages, and a topic's training-period CTR should predict them better than the overall CTR does.
    searches_sql = f"(FROM {log_reports_sql.DATED_SEARCHES} JOIN '{out}/query_topics.parquet/*.parquet' USING (query_norm))"
    [(gain, purity)] = run_duckdb_query(
        folder,
        f"""WITH s AS {searches_sql}, old AS (FROM s WHERE ts < '2024-04-20'), new AS (FROM s WHERE ts >= '2024-04-20'),
            rates AS (SELECT topic, avg(clicked::INT) AS own FROM old GROUP BY ALL),
            visits AS (
                SELECT doc_id, need, query_norm FROM new JOIN click_events USING (event_id)
                WHERE doc_id <> '' GROUP BY 1, 2, 3 HAVING count(DISTINCT event_id) > 1
                QUALIFY row_number() OVER (PARTITION BY query_norm ORDER BY count(*) DESC, doc_id) = 1
            )
            SELECT 1 - sum((clicked::INT - own) ** 2) / sum((clicked::INT - (SELECT avg(clicked::INT) FROM old)) ** 2),
                   (SELECT avg((a.need = b.need)::INT) FROM visits a JOIN visits b USING (doc_id)
                    WHERE a.query_norm < b.query_norm)
            FROM new JOIN rates USING (topic)""",
    )[1]
    assert gain > 0.05 and purity > 0.7


def test_long_query_is_not_materialized_once_per_token(spark, monkeypatch):
    long_query = " ".join(f"w{n}" for n in range(300))
    sizes = []
    original_materialize = topics.Workspace.materialize

    def materialize_and_record_size(workspace, df):
        materialized = original_materialize(workspace, df)
        sizes.append(len(repr(collect_rows(materialized))))
        return materialized

    monkeypatch.setattr(topics.Workspace, "materialize", materialize_and_record_size)
    empty_links = make_df(spark, "query_norm STRING, doc_id STRING, q_count BIGINT", [])
    result = topics.discover_topics(
        make_df(spark, "query_norm STRING", [(long_query,), (f"{long_query} too",)]),
        empty_links,
    )
    assert_same_rows(
        result,
        [
            (long_query, 1, topics.OTHER_TOPIC, long_query),
            (f"{long_query} too", 1, topics.OTHER_TOPIC, long_query),
        ],
    )
    assert max(sizes) < 30 * len(long_query)


def test_query_is_assigned_via_page_whose_top_query_has_most_distinct_searches(spark):
    searches = make_df(
        spark,
        "query_norm STRING",
        [("copied",)] * 9 + [("popular",)] * 5 + [("both",)] * 2,
    )
    links = [
        ("copied", "x", 3),
        ("popular", "y", 5),
        ("both", "x", 2),
        ("both", "y", 2),
    ]
    result = topics.discover_topics(
        searches,
        make_df(spark, "query_norm STRING, doc_id STRING, q_count BIGINT", links),
    )
    assert_same_rows(
        result["query_norm", "need"],
        [("copied", "copied"), ("popular", "popular"), ("both", "popular")],
    )
