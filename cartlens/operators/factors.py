"""The best new products of every user under a factor model."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The scoring travels with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HELD = 4_000_000  # products held by all users of a group
BLOCK = 500_000  # products in a block


def near_groups(points: np.ndarray, most: int) -> list[np.ndarray]:
    """The rows of ``points`` in groups of at most ``most`` that lie close together: each
    larger group is halved along the axis on which it spreads most."""
    groups, larger = [], [np.arange(len(points))]
    while larger:
        rows = larger.pop()
        if len(rows) <= most:
            groups.append(rows)
            continue
        spread = points[rows]
        order = np.argpartition(spread[:, spread.var(0).argmax()], len(rows) // 2)
        larger += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return groups


def _vectors(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def best_new(top_k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds each user's ``top_k`` best products in a block, without those that the user holds.

    Products close together form a cell, whose centre and radius limit the scores in it.  Users close
    together go through the cells from the highest limit down, and skip those that can't hold one of
    their best products any more.
    """

    def find(users: pa.Table, products: pa.Table) -> pa.Table:
        if not users.num_rows or not products.num_rows:
            return pa.table({"user_id": users["user_id"][:0], "product_id": products["product_id"][:0], "score": np.empty(0, np.float32)})
        u, p = _vectors(users), _vectors(products)
        names, ids = products["product_id"].to_numpy(), products["id"].to_numpy()
        held, by_id = users["held"].combine_chunks(), np.argsort(ids)
        sizes = held.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        held = by_id[np.searchsorted(ids, held.flatten().to_numpy(), sorter=by_id)]
        axes = np.linalg.eigh(p.T @ p)[1]
        cells = near_groups(p @ axes, 64)
        centres = np.array([p[cell].mean(0) for cell in cells])
        radii = np.array([np.linalg.norm(p[cell] - centre, axis=1).max() for cell, centre in zip(cells, centres)])
        longest = np.linalg.norm(p, axis=1).max()
        place, found = np.empty(len(p), np.int64), []
        for rows in near_groups(u @ axes, 512):
            v = u[rows]
            length = np.linalg.norm(v, axis=1)[:, None]
            rounding = 1e-5 * longest * length
            limits = v @ centres.T + length * radii + rounding
            order = np.argsort(-limits.max(0))
            turns = np.concatenate([cells[cell] for cell in order])
            place[turns] = np.arange(len(turns))
            owned = place[np.concatenate([held[ends[row] - sizes[row]:ends[row]] for row in rows])]
            by_place = np.argsort(owned)
            owned, owner = owned[by_place], np.repeat(np.arange(len(rows)), sizes[rows])[by_place]
            best, last = np.full((len(rows), top_k), -np.inf, np.float32), 0
            for some in np.split(order, np.arange(8, len(order), 64)):
                first, last = last, last + sum(len(cells[cell]) for cell in some)
                if not (limits[:, some] >= best[:, :1]).any():
                    continue
                scores = v @ p[turns[first:last]].T
                taken = slice(*np.searchsorted(owned, [first, last]))
                scores[owner[taken], owned[taken] - first] = -np.inf
                high = np.flatnonzero((scores >= best[:, :1] - rounding).any(0))
                scores = scores[:, high]
                best = np.partition(np.hstack([best, scores]), -top_k, axis=1)[:, -top_k:]
                row, column = np.nonzero((scores >= best[:, :1] - rounding) & (scores > -np.inf))
                found.append((rows[row], turns[first + high[column]]))
        row, column = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
        # Scored alike wherever they stood, so that equal products tie; in eight partial sums, which give the model's own scores.
        sums = np.zeros((len(row), 8), np.float32)
        for k in range(0, p.shape[1], 8):
            some = p[column, k:k + 8]
            sums[:, :some.shape[1]] += u[row, k:k + 8].astype(np.float64) * some
        scores = sums.cumsum(1)[:, -1]
        order = np.lexsort([names[column], -scores, row])
        row, column, scores = row[order], column[order], scores[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < top_k
        return pa.table({"user_id": users["user_id"].take(pa.array(row[kept])), "product_id": products["product_id"].take(pa.array(column[kept])),
                         "score": scores[kept]})

    return find


def best_new_products(users: DataFrame, products: DataFrame, top_k: int, groups: int, blocks: int) -> DataFrame:
    """``(user_id, rank, product_id, score)``: the ``top_k`` products of each user with the highest
    product of both ``features``, without those in ``held``; the smaller ``product_id`` first among equals.

    ``users`` has ``(id, user_id, features, held)`` and ``products`` ``(id, product_id, features)``, with ids
    from 0 on; ``held`` lists ids of products.  Each task compares a group of users with a block of products.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (users.withColumn("x", F.col("id") % groups).withColumn("y", every(blocks))
             .withColumn("held", F.filter("held", lambda product: product % blocks == F.col("y"))))
    offered = products.withColumn("y", F.col("id") % blocks).withColumn("x", every(groups))
    kinds = users.schema["user_id"].dataType.simpleString(), products.schema["product_id"].dataType.simpleString()
    found = (asked.groupBy("x", "y").cogroup(offered.groupBy("x", "y"))
             .applyInArrow(best_new(top_k), f"user_id {kinds[0]}, product_id {kinds[1]}, score float"))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_k)
            .select("user_id", "rank", "product_id", "score"))
