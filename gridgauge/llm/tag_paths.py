"""Main content extraction from web pages by tag-path ratios (based on Wu et al., 2013 and 2016).

Similar blocks share a tag path, and article blocks are long and rich in punctuation.
Python only splits a page into blocks. Spark's array functions then work within the page's row:

1. aggregate text length, punctuation and link text per path, and combine the ratios into a score;
2. smooth each block's score using adjacent blocks and DOM proximity to the best path, which boosts
   the article's headings and short lines;
3. keep the paths whose mean smoothed score reaches the threshold.
"""

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from gridgauge.llm.arrays import make_text_udf
from gridgauge.llm.markup import extract_text_blocks
from gridgauge.llm.spans import bind

CONTENT_THRESHOLD = 0.45

# Weights for the previous, current and next block.
_SMOOTHING_KERNEL = {-1: 0.15, 0: 0.7, 1: 0.15}
# Score multipliers for paths inside an article element and paths in the headline's container.
_ARTICLE_BONUS = 4.0
_HEADLINE_BONUS = 4.0
_MAX_LINK_DENSITY = 0.7
_PUNCTUATION_PATTERN = "[.,;:!?。，、！？]"

_BLOCK_ARROW_TYPE = pa.struct(
    [("place", pa.int32()), ("text", pa.string()), ("linked", pa.int32())]
)
_PATH_ARROW_TYPE = pa.struct(
    [
        ("steps", pa.list_(pa.string())),
        ("is_furniture", pa.bool_()),
        ("blocks", pa.list_(_BLOCK_ARROW_TYPE)),
    ]
)
_PATHS_TYPE = (
    "array<struct<steps array<string>, is_furniture boolean, "
    "blocks array<struct<place int, text string, linked int>>>>"
)


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Replace ``html`` with the extracted article ``text``, overwriting any existing ``text``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in
    page order. The text is empty if the page is null, empty or only boilerplate such as menus. Ties
    for the best path go to the first one on the page.
    """
    parsed_paths = make_text_udf(_extract_tag_paths, _PATHS_TYPE)("html")
    paths_df = pages.drop("text").withColumn("text", parsed_paths).drop("html")
    scored_paths = bind(
        _find_headline_container(col("text")),
        lambda container: transform("text", lambda p: _with_score(p, container)),
    )
    return paths_df.withColumn(
        "text", bind(scored_paths, lambda paths: _extract_content(paths, threshold))
    )


def _extract_tag_paths(pages: pa.Array) -> pa.Array:
    def group_blocks_by_path(page: str) -> list[tuple]:
        blocks_by_path = defaultdict(list)
        for position, (path, text, link_chars) in enumerate(extract_text_blocks(page)):
            blocks_by_path[path.steps, bool(path.furniture)].append(
                (position, text, link_chars)
            )
        return [(*path, blocks) for path, blocks in blocks_by_path.items()]

    return pa.array(
        map(group_blocks_by_path, pages.to_pylist()), pa.list_(_PATH_ARROW_TYPE)
    )


def _find_headline_container(paths: Column) -> Column:
    """Return the tag path of the element containing the first non-boilerplate headline, if any."""
    headlines = F.filter(
        paths, lambda path: ~path["is_furniture"] & _is_headline(path["steps"])
    )
    return F.filter(get(headlines, 0)["steps"], lambda step: ~step.startswith("h"))


def _with_score(path: Column, headline_container: Column) -> Column:
    """Add a ``score`` field that combines the path's ratios. Boilerplate and link lists score 0."""
    blocks = path["blocks"]

    def compute_score(text_length: Column) -> Column:
        punctuation_count = _array_sum(
            blocks, lambda block: regexp_count(block["text"], lit(_PUNCTUATION_PATTERN))
        )
        link_density = _array_sum(blocks, lambda block: block["linked"]) / text_length
        text_ratio = text_length / size(blocks)
        punctuation_ratio = punctuation_count / size(blocks)
        bonus = when(_article_depth(path["steps"]) > 0, _ARTICLE_BONUS).otherwise(1.0)
        in_headline_container = (
            F.slice(path["steps"], 1, array_size(headline_container))
            == headline_container
        )
        bonus *= when(in_headline_container, _HEADLINE_BONUS).otherwise(1.0)
        text_score = sqrt(text_length * text_ratio) * (1 + log1p(punctuation_ratio))
        score = text_score * (1.1 - link_density) * bonus
        return when(
            (link_density <= _MAX_LINK_DENSITY) | _is_headline(path["steps"]), score
        ).otherwise(0.0)

    text_length = _array_sum(blocks, lambda block: length(block["text"]))
    return path.withField(
        "score",
        when(path["is_furniture"], 0.0).otherwise(bind(text_length, compute_score)),
    )


def _extract_content(paths: Column, threshold: float) -> Column:
    def select_content(best_path: Column, scores: Column) -> Column:
        def smooth_block_score(block: Column) -> Column:
            window_scores = {
                offset: get(scores, block["place"] + offset)
                for offset in _SMOOTHING_KERNEL
            }
            return sum(
                weight * coalesce(window_scores[offset], lit(0.0))
                for offset, weight in _SMOOTHING_KERNEL.items()
            )

        def is_content(path: Column) -> Column:
            relative_score = (
                _array_sum(path["blocks"], smooth_block_score)
                / size(path["blocks"])
                / best_path["score"]
            )
            smoothed_score = (
                relative_score + _path_proximity(path["steps"], best_path["steps"])
            ) / 2
            return when(path["score"] > 0, smoothed_score >= threshold).otherwise(False)

        return sort_array(flatten(F.filter(paths, is_content)["blocks"]))["text"]

    def get_block_scores(path: Column) -> Column:
        score = path["score"].alias("score")
        return transform(path["blocks"], lambda block: struct(block["place"], score))

    best_position = array_position(paths["score"], array_max(paths["score"])).cast(
        "int"
    )
    ordered_scores = sort_array(flatten(transform(paths, get_block_scores)))["score"]
    texts = bind(
        get(paths, best_position - 1),
        lambda best_path: bind(ordered_scores, lambda s: select_content(best_path, s)),
    )
    return array_join(texts, " ")


def _path_proximity(steps: Column, best_steps: Column) -> Column:
    """Return 1 for a path in the best path's container, halved for each container between them.

    Containers are generic elements; lists, quotes and tables count as part of the text flow. Leaving
    a container within the same article has no penalty, and a headline is allowed one extra container.
    """

    def count_containers(path: Column, common_depth: Column, pattern: str) -> Column:
        return size(
            F.filter(
                path, lambda step, depth: (depth >= common_depth) & step.rlike(pattern)
            )
        )

    def compute_distance(common_depth: Column) -> Column:
        container_pattern = r"^(?:div|section|article|main|td\.)"
        tree_distance = count_containers(
            steps, common_depth, container_pattern
        ) + count_containers(best_steps, common_depth, container_pattern)
        in_same_article = _article_depth(best_steps).between(1, common_depth)
        return when(
            in_same_article, count_containers(steps, common_depth, "^(?:div|article)")
        ).otherwise(tree_distance)

    step_matches = zip_with(
        steps, best_steps, lambda left, right: left.eqNullSafe(right)
    )
    common_depth = array_position(concat(step_matches, array(lit(False))), False) - 1
    distance = bind(common_depth, compute_distance) - _is_headline(steps).cast("int")
    return F.pow(0.5, greatest(distance, lit(0)))


def _article_depth(steps: Column) -> Column:
    """Return the 1-based depth of the outermost ``article``, falling back to ``main``, then 0."""

    def find_depth(tag: str) -> Column:
        return array_position(transform(steps, lambda step: step.startswith(tag)), True)

    return when(find_depth("article") > 0, find_depth("article")).otherwise(
        find_depth("main")
    )


def _is_headline(steps: Column) -> Column:
    return exists(steps, lambda step: step.startswith("h1"))


def _array_sum(items: Column, get_value: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, item: acc + get_value(item))
