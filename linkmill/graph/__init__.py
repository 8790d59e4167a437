"""Link graph algorithms implemented as iterative joins and aggregations.

When all vertices send messages in every iteration, several iterations are chained into one plan
that shuffles the edges once (``iteration``). When the active set shrinks, only the changed vertices
are joined to bucketed edges (``frontier``). Both checkpoint their state to work tables in shared
storage, which truncates lineage and limits recomputation after an executor is lost.
"""
