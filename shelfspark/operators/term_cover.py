"""Select a small set of search terms that covers every SKU, using greedy set cover per retailer.

The greedy algorithm is sequential, but the same terms can be selected in parallel. A term that
ranks first for every uncovered SKU it matches is unaffected by earlier selections, so all such terms
are selected in one pass. These passes repeat for a large retailer until its remaining row count
fits in a single task.
"""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from shelfspark.operators.relational import (
    null_safe_join,
    find_skewed_keys,
    union_all,
    with_row_number,
)
from shelfspark.sources.workspace import materialize

MATCHES_PER_TASK = 250_000
TERM_KEY = ["retailer", "query_idx"]
SKU_KEY = ["retailer", "sku"]


def search_term_cover(
    eligible: DataFrame, matches_per_task: int = MATCHES_PER_TASK
) -> DataFrame:
    """Return the selected terms in order, with their new and cumulative SKU counts.

    Each step selects the term that covers the most new SKUs, breaking ties by lowest ``query_idx``.
    """
    matches = materialize(eligible.select(*TERM_KEY, "sku").distinct())
    selections = []
    while (
        skewed_keys := find_skewed_keys(matches, ["retailer"], matches_per_task)
    ) is not None:
        selections.append(
            _greedy_set_cover(
                null_safe_join(matches, skewed_keys, ["retailer"], "anti")
            )
        )
        matches = null_safe_join(matches, skewed_keys, ["retailer"], "semi")
        best_terms = materialize(_find_locally_best_terms(matches))
        selections.append(best_terms)
        covered_skus = matches.join(best_terms, TERM_KEY, "semi").select(*SKU_KEY)
        matches = materialize(matches.join(covered_skus, SKU_KEY, "anti"))
    return _rank_selected_terms(
        materialize(union_all([*selections, _greedy_set_cover(matches)]))
    )


def _find_locally_best_terms(matches: DataFrame) -> DataFrame:
    gains = matches.groupBy(*TERM_KEY).agg(count("*").alias("new_skus"))
    return (
        null_safe_join(matches, gains, TERM_KEY)
        .groupBy(*SKU_KEY)
        .agg(expr("min(struct(-new_skus, query_idx, new_skus)) AS best"))
        .groupBy("retailer", "best.query_idx", "best.new_skus")
        .agg(count("*").alias("won"))
        .where("won = new_skus")
        .drop("won")
    )


def _greedy_set_cover(matches: DataFrame) -> DataFrame:
    def select_terms(retailer_matches: pa.Table) -> pa.Table:
        columns = retailer_matches.to_pydict()
        skus_by_term: dict[int, set[str]] = {}
        for term, sku in zip(columns["query_idx"], columns["sku"]):
            skus_by_term.setdefault(term, set()).add(sku)
        # Lazy greedy: marginal gains never increase, so only re-evaluate the top of the heap.
        heap = sorted((-len(skus), term) for term, skus in skus_by_term.items())
        covered_skus, selected_terms = set(), []
        while heap:
            negated_gain, term = heapq.heappop(heap)
            new_skus = skus_by_term[term] = skus_by_term[term] - covered_skus
            if len(new_skus) == -negated_gain:
                covered_skus |= new_skus
                selected_terms.append(
                    {
                        "retailer": columns["retailer"][0],
                        "query_idx": term,
                        "new_skus": len(new_skus),
                    }
                )
            elif new_skus:
                heapq.heappush(heap, (-len(new_skus), term))
        return pa.Table.from_pylist(selected_terms)

    schema = "retailer string, query_idx long, new_skus long"
    return matches.groupBy("retailer").applyInArrow(select_terms, schema)


def _rank_selected_terms(selected_terms: DataFrame) -> DataFrame:
    """Restore the greedy selection order, in which marginal gains never increase.

    The running total uses a window over each retailer's few distinct gains instead of all its terms.
    """
    gain_window = Window.partitionBy("retailer").orderBy(desc("new_skus"))
    gain_totals = (
        selected_terms.groupBy("retailer", "new_skus")
        .agg(count("*").alias("terms"))
        .withColumns(
            {
                "last_pick": F.sum("terms").over(gain_window),
                "last_covered": expr("sum(terms * new_skus)").over(gain_window),
            }
        )
    )
    ranked = with_row_number(
        selected_terms, ["retailer"], [desc("new_skus"), "query_idx"]
    )
    return null_safe_join(ranked, gain_totals, ["retailer", "new_skus"]).selectExpr(
        *TERM_KEY,
        "position AS pick_no",
        "new_skus",
        "last_covered - (last_pick - position) * new_skus AS covered_skus",
    )
