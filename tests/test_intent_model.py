"""Purchase-intent model: ranking quality on held-out recent journeys, and repeatable scores."""

from __future__ import annotations

from funnelscope.plans import intent_model, jobs


def test_held_out_auc_and_repeatability(spark, small_dir):
    prepared = jobs.prepared(spark, small_dir)
    scores = intent_model.purchase_intent_scores(prepared)
    rows = sorted(tuple(r) for r in scores.collect())
    assert rows and all(0.0 <= s <= 1.0 for _, s in rows)
    assert intent_model.area_under_roc(scores, prepared) >= 0.75
    again = sorted(tuple(r) for r in intent_model.purchase_intent_scores(prepared).collect())
    assert [c for c, _ in again] == [c for c, _ in rows]
    assert all(abs(a - b) < 1e-9 for (_, a), (_, b) in zip(again, rows))
