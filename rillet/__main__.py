"""Run one job from the command line.

    python -m rillet hot_items --data /landed --out /results/hot_items
    python -m rillet word_count --data /landed --show 20

The result is written as Parquet (or CSV/JSON with ``--format``); an existing
output folder is kept unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import sys

from rillet.plans import edits, exports, feeds, numbers, products, scores, shopping, students, supply, trending, words
from rillet.session import build_session

JOBS = {
    fn.__name__: fn
    for fn in (
        trending.hot_items, trending.hot_items_stream, trending.hot_items_report, trending.item_window_views,
        trending.hot_categories, trending.behavior_counts_hourly, trending.distinct_viewers_hourly_approx,
        trending.item_conversion, trending.session_activity,
        shopping.abandoned_carts, shopping.next_item_views, shopping.hot_items_late_report,
        words.word_count, words.word_count_raw, words.keyword_count, words.top_words, words.distinct_words_approx,
        words.tokenize_space,
        feeds.word_count_stream, feeds.word_count_stream_totals, feeds.keyword_count_stream, feeds.feed_archive,
        feeds.windowed_word_count, feeds.tumbling_all, feeds.window_join, feeds.window_cogroup, feeds.interval_join,
        scores.parse_game_log, scores.user_score, scores.team_score, scores.bad_record_count,
        scores.bad_record_quarantine, scores.user_score_stream, scores.team_score_hourly, scores.score_leaderboard, scores.suspicious_players,
        products.product_join_export, products.product_export_reload, products.product_lookup, products.stock_totals,
        supply.supply_chain, supply.supply_chain_nation_pairs, supply.partsupp_parse, supply.partsupp_range_export, supply.shipping_volume, supply.supply_profit,
        edits.edit_volume, edits.edit_volume_top_users, edits.running_edit_bytes, edits.bot_edit_share_hourly, edits.edit_volume_by_title,
        edits.edit_reverts,
        numbers.count_window_sum, numbers.iterate_decrement, numbers.split_select_parity, numbers.parse_integers,
        numbers.connect_map,
        students.student_latest, students.running_fold, students.running_max, students.running_max_by,
        students.global_reduce,
        exports.token_range_export, exports.rule_partition_export, exports.hash_partition_export,
        exports.rebalance_export,
    )
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m rillet", description="Run one rillet job over landed tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the landed <table>.parquet tables")
    parser.add_argument("--out", help="output folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--show", type=int, metavar="N", help="print N result rows instead of writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.out is None and args.show is None:
        parser.error("give --out or --show")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        writer = result.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
