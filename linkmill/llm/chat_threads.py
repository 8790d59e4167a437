"""Convert email and forum threads into chat conversations, inferring replies from quoted text.

Messages have a ``conv_id`` (thread id), a ``turn`` (arrival order within the thread), a ``role``
and a ``text`` in which quoted lines start with one ``>`` per nesting level. All steps are native
Spark expressions, and none collects a whole thread, since threads can be arbitrarily long.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmill.llm.scratch import Store, scratch_space
from linkmill.operators.frames import evaluate_once
from linkmill.operators.skew import fan_out_join, salted_lookup_join
from linkmill.storage.workspace import WorkTable, materialize

MESSAGES_PER_ROW = 64

# ChatML message template, with placeholders for the role and the content.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKERS = r"^[ \t]*+>[ \t>]*+"
# A line such as "On Monday, Kim wrote:" just before a quote.
_ATTRIBUTION = r"(?m)^.*\b(?:wrote|writes):[ \t]*+\n(?=\s*+>)"

# All text that a message quotes at the same depth is treated as one quote.
_QUOTE_KEY = ["message", "depth"]
# Threads are partitioned into spans of 2 ** _SPAN_BITS turns to spread the search across tasks.
_SPAN_BITS = 8


def build_conversations(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_row: int = MESSAGES_PER_ROW,
) -> DataFrame:
    """Group messages into conversations in reply order, with quoted text removed.

    A message's parent is the earlier message in its thread whose sentences it quotes most, at the
    lowest quote depth that has a match. Ties go to the latest message. Matching ignores case,
    spacing and line breaks. Without a match, the parent is the previous turn; if there is none, the
    message starts a conversation. The first reply to a message continues its conversation. Each
    later reply starts a new branch, which repeats the parent at position 0.

    Returns ``conv_id``, ``branch`` (an id), ``part``, ``messages`` (``position``, ``turn``,
    ``role``, ``content`` and the ``quote_depth`` that matched the parent) and ``chat``, rendered
    with ``template``. Long conversations are split across rows, numbered by ``part`` from 0.

    Duplicate rows are dropped, but distinct messages with the same turn are all kept. A null text
    defaults to empty and a null role to ``unknown``. A message with a null ``conv_id`` or ``turn``
    forms its own conversation. Empty input returns no rows.
    """
    with scratch_space(messages.sparkSession) as store:
        parsed = materialize(_parse_messages(messages))
        positions = _assign_thread_positions(
            store(_link_to_parents(parsed, store)), store
        )
    contents = parsed.select("message", "conv_id", "turn", "role", "content")
    message = F.struct("position", "turn", "role", "content", "quote_depth")
    rendered = F.transform(
        "messages", lambda m: F.format_string(template, m.role, m.content)
    )
    return (
        salted_lookup_join(positions, contents, "message")
        .groupBy(
            "conv_id", "branch", F.expr(f"position DIV {messages_per_row:d} AS part")
        )
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .withColumn("chat", F.array_join(rendered, ""))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Derive a ``message`` id, the unquoted ``content`` and hashed ``passages`` at every depth."""
    df = messages.selectExpr(
        "conv_id",
        "CAST(turn AS bigint) AS turn",
        "nvl(CAST(role AS string), 'unknown') AS role",
        "nvl(CAST(text AS string), '') AS text",
    ).distinct()
    cleaned_text = (
        rf"regexp_replace(regexp_replace(text, r'\r\n?', '\n'), r'{_ATTRIBUTION}', '')"
    )
    df = df.selectExpr(
        "md5(to_json(struct(*))) AS message",
        "conv_id",
        "turn",
        "role",
        f"{cleaned_text} AS text",
    )
    sentences = (
        r"split(trim(regexp_replace(lower(run.text), r'(?U)\s+', ' ')), r'(?<=[.!?]) ')"
    )
    column_exprs = {
        "lines": r"split(text, '\n')",
        "markers": f"transform(lines, line -> regexp_extract(line, r'{_QUOTE_MARKERS}', 0))",
        "depths": "transform(markers, marker -> regexp_count(marker, '>'))",
        "bodies": "zip_with(lines, markers, (line, marker) -> substr(line, length(marker) + 1))",
        "starts": "filter(sequence(0, size(lines) - 1), i -> i = 0 OR depths[i] != depths[i - 1])",
        "runs": (
            "transform(starts, (start, i) -> struct(depths[start] AS depth, array_join("
            r"slice(bodies, start + 1, nvl(get(starts, i + 1), size(lines)) - start), '\n'"
            ") AS text))"
        ),
        "passages": (
            f"flatten(transform(runs, run -> transform(array_remove({sentences}, ''), s ->"
            " struct(run.depth AS depth, xxhash64(s) AS passage, length(s) AS size))))"
        ),
    }
    for name, expression in column_exprs.items():
        df = evaluate_once(df, name, F.expr(expression))
    unquoted = (
        r"transform(filter(runs, run -> run.depth = 0), run -> btrim(run.text, '\n'))"
    )
    content = rf"array_join(array_remove({unquoted}, ''), '\n\n') AS content"
    return df.selectExpr(
        "message",
        "conv_id",
        "turn",
        "role",
        content,
        "array_distinct(passages) AS passages",
    )


def _link_to_parents(parsed: DataFrame, store: Store) -> DataFrame:
    """Return each ``message`` with its ``turn``, ``parent`` and the matching ``quote_depth``."""
    threaded = parsed.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    passages = threaded.selectExpr(
        "message", "conv_id", "turn", "inline(passages)"
    ).withColumn("passage", F.xxhash64("conv_id", "passage"))
    quoted_parents = (
        _score_quote_sources(passages, store)
        .repartition("message")
        .groupBy(*_QUOTE_KEY)
        .agg(F.expr("max(struct(size, source)).source.message AS parent"))
        .filter("parent IS NOT NULL")
        .groupBy("message")
        .agg(
            F.min_by("parent", "depth").alias("parent"),
            F.min("depth").alias("quote_depth"),
        )
    )
    preceding = threaded.groupBy("conv_id", F.expr("try_add(turn, 1) AS turn")).agg(
        F.min("message").alias("preceding")
    )
    return (
        parsed.join(store(preceding), ["conv_id", "turn"], "left")
        .join(quoted_parents, "message", "left")
        .selectExpr(
            "message", "turn", "nvl(parent, preceding) AS parent", "quote_depth"
        )
    )


def _score_quote_sources(passages: DataFrame, store: Store) -> DataFrame:
    """Score each earlier candidate ``source`` of a quote by the ``size`` of the matching text.

    Unmatched text votes for a null source, so that a boilerplate phrase in an otherwise unmatched
    quote does not determine the parent.
    """
    unquoted = passages.filter("depth = 0").selectExpr(
        "passage", "struct(turn, message, conv_id) AS source"
    )
    first_source = F.min("source").alias("source")
    n_sources = F.count("*").alias("n_holders")
    passage_stats = store(unquoted.groupBy("passage").agg(first_source, n_sources))
    matches = store(
        salted_lookup_join(
            passages.filter("depth > 0"), passage_stats, "passage", "left"
        )
        .withColumn(
            "source",
            F.expr("if(source.turn < turn AND source.conv_id = conv_id, source, NULL)"),
        )
        # Only passages that occur in several messages still need to be tracked individually.
        .withColumn(
            "passage", F.expr("if(source IS NOT NULL AND n_holders > 1, passage, NULL)")
        )
        .groupBy(*_QUOTE_KEY, "conv_id", "turn", "source", "passage")
        .agg(F.sum("size").alias("size"), F.max("n_holders").alias("n_holders"))
    )
    votes = matches.filter("passage IS NULL").select(*_QUOTE_KEY, "source", "size")
    repeated = matches.filter("passage IS NOT NULL").drop("source")
    if repeated.isEmpty():
        return votes
    sources = store(
        salted_lookup_join(
            unquoted, passage_stats.filter("n_holders > 1").select("passage"), "passage"
        )
    )
    return _add_repeated_passage_votes(
        votes, store(_with_latest_source(repeated, sources)), sources, store
    )


def _with_latest_source(repeated: DataFrame, sources: DataFrame) -> DataFrame:
    """As-of join each quoted passage to its latest ``source`` strictly before the quote's turn."""
    source_events = sources.select("*", "source.conv_id", "source.turn")
    events = repeated.unionByName(source_events, allowMissingColumns=True).withColumn(
        "span", F.shiftright("turn", _SPAN_BITS)
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    latest_source = F.max("source")
    span_window = preceding_rows.partitionBy("conv_id", "passage").orderBy("span")
    carryover = events.groupBy("conv_id", "passage", "span").agg(
        latest_source.alias("source")
    )
    carryover = carryover.withColumn("source", latest_source.over(span_window))
    # Rows carried over from earlier spans have a null turn and sort first. Within a turn, source
    # rows sort last.
    turn_window = preceding_rows.partitionBy("conv_id", "passage", "span").orderBy(
        "turn", F.isnull("message")
    )
    return (
        events.unionByName(carryover, allowMissingColumns=True)
        .withColumn("source", latest_source.over(turn_window))
        .filter("message IS NOT NULL")
        .drop("span")
    )


def _add_repeated_passage_votes(
    votes: DataFrame, repeated: DataFrame, sources: DataFrame, store: Store
) -> DataFrame:
    """Add votes for ``repeated`` passages, pruning sources that cannot have the best score.

    The latest source of each quoted passage is scored first. Any other source's score is bounded by
    the total size of the rarest quoted passage it contains and all more frequent ones. A passage is
    joined to its sources only if that upper bound beats the current best, which is never the case
    for a footer alone.
    """
    join_key = F.expr("source.message || passage AS holding")

    def get_candidate_votes(candidates: DataFrame) -> DataFrame:
        pairs = candidates.distinct().join(repeated.drop("source"), _QUOTE_KEY)
        pairs = store(pairs.select(*votes.columns, join_key))
        return salted_lookup_join(pairs, sources.select(join_key), "holding").select(
            votes.columns
        )

    def sum_votes(df: DataFrame) -> DataFrame:
        return df.groupBy(*_QUOTE_KEY, "source").agg(F.sum("size").alias("size"))

    initial_candidates = repeated.select(*_QUOTE_KEY, "source").union(
        votes.drop("size").dropna()
    )
    scores_by_quote = sum_votes(
        votes.union(get_candidate_votes(initial_candidates))
    ).groupBy(*_QUOTE_KEY)
    best = store(scores_by_quote.agg(F.expr("max(struct(size, source)) AS best")))
    upper_bound = F.sum("size").over(
        Window.partitionBy(*_QUOTE_KEY).orderBy(F.desc("n_holders"), "passage")
    )
    exceeds_best = "struct(size, source) > best"
    unpruned = store(
        repeated.withColumn("size", upper_bound)
        .join(best, _QUOTE_KEY)
        .filter(exceeds_best)
    )
    best_sources = best.select(*_QUOTE_KEY, "best.source", "best.size")
    if unpruned.isEmpty():
        return best_sources
    extra_candidates = fan_out_join(unpruned.drop("source"), sources, "passage").filter(
        f"source.turn < turn AND source.conv_id = conv_id AND {exceeds_best}"
    )
    return best_sources.union(
        sum_votes(get_candidate_votes(extra_candidates.select(*_QUOTE_KEY, "source")))
    )


def _assign_thread_positions(links: DataFrame, store: Store) -> DataFrame:
    """Assign each ``message`` a ``branch`` and ``position`` by pointer doubling over reply links.

    A chain of ``n`` replies takes log2(n) joins. No two unresolved messages ever point to the same
    ancestor, so these joins have no hot keys.
    """
    first_replies = links.groupBy("parent").agg(
        F.expr("min(struct(turn, message)).message AS heir")
    )
    replies = salted_lookup_join(
        links.filter("parent IS NOT NULL"), store(first_replies), "parent"
    )
    reply_state = replies.selectExpr(
        "message",
        "quote_depth",
        "if(message = heir, NULL, parent) AS context",
        "if(message = heir, parent, message) AS branch",
        "1L AS position",
        "message != heir AS is_placed",
    )
    root_state = links.filter("parent IS NULL").selectExpr(
        "message", "quote_depth", "NULL", "message AS branch", "0L", "true"
    )
    with WorkTable(links.sparkSession) as table:
        state = table.store(reply_state.union(root_state))
        while not state.filter("NOT is_placed").isEmpty():
            state = table.store(
                state.filter("is_placed").union(_pointer_doubling_step(state))
            )
        contexts = state.filter("context IS NOT NULL").selectExpr(
            "context", "branch", "0L", "NULL"
        )
        members = state.select("message", "branch", "position", "quote_depth")
        return materialize(members.union(contexts))


def _pointer_doubling_step(state: DataFrame) -> DataFrame:
    """Replace each unresolved message's pointer with that of the ancestor it points to."""
    ancestors = state.selectExpr(
        "message AS branch", "struct(branch, position, is_placed) AS up"
    )
    update_exprs = "up.branch", "position + up.position", "up.is_placed"
    unresolved = state.filter("NOT is_placed").join(ancestors, "branch")
    return unresolved.selectExpr("message", "quote_depth", "context", *update_exprs)
