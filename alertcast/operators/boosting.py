"""A compact histogram gradient booster for squared error, run per group.

MLlib fits one model at a time across the cluster; per-series models and
tuning trials instead need many small fits side by side. This booster fits one
group's rows inside a task (``groupBy(keys).applyInPandas``), so Spark spreads
series and trials over executors. Trees grow depth-wise (``max_depth``) or
leaf-wise (``max_leaves``, best gain first) on quantile bins, with a minimum
number of rows per leaf, L2 leaf shrinkage, row subsampling and a seed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoosterParams:
    n_estimators: int = 100
    learning_rate: float = 0.3
    max_depth: int | None = 6
    max_leaves: int | None = None
    min_child_samples: int = 1
    reg_lambda: float = 1.0
    subsample: float = 1.0
    max_bins: int = 255
    seed: int = 42


@dataclass
class _Tree:
    feature: list = field(default_factory=list)
    threshold: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    value: list = field(default_factory=list)

    def add_leaf(self, value: float) -> int:
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(value)
        return len(self.value) - 1

    def predict(self, X: np.ndarray) -> np.ndarray:
        feature = np.asarray(self.feature)
        threshold = np.asarray(self.threshold)
        left, right, value = np.asarray(self.left), np.asarray(self.right), np.asarray(self.value)
        node = np.zeros(len(X), dtype=np.int64)
        while True:
            f = feature[node]
            inner = f >= 0
            if not inner.any():
                return value[node]
            idx = np.nonzero(inner)[0]
            go_left = X[idx, f[idx]] <= threshold[node[idx]]
            node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])


class HistogramBooster:
    """Squared-error gradient boosting; the initial prediction is the training mean."""

    def __init__(self, params: BoosterParams | None = None, **kw) -> None:
        self.params = params or BoosterParams(**kw)
        self.trees: list[_Tree] = []
        self.base = 0.0

    # Binning: candidate thresholds are distinct values, or quantiles when too many.
    def _bin(self, X: np.ndarray):
        self.edges = []
        for j in range(X.shape[1]):
            u = np.unique(X[:, j])
            if len(u) > self.params.max_bins:
                u = np.unique(np.quantile(X[:, j], np.linspace(0, 1, self.params.max_bins)))
            self.edges.append(u[:-1] if len(u) > 1 else u[:0])
        cols = [np.searchsorted(e, X[:, j], side="left") for j, e in enumerate(self.edges)]
        Xb = np.stack(cols, axis=1) if cols else np.zeros((len(X), 0), dtype=np.int64)
        sizes = [len(e) + 1 for e in self.edges]
        self._offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if sizes else np.zeros(0, np.int64)
        self._width = int(sum(sizes))
        self._n_feat = len(sizes)
        self._flat = Xb + self._offsets[None, :]
        # Per concatenated bin: its feature, bin index, split threshold, whether a
        # split after it is possible, and where its feature's bins start.
        self._col_feature = np.concatenate([np.full(n, j) for j, n in enumerate(sizes)]) if sizes else np.zeros(0, int)
        self._col_bin = np.concatenate([np.arange(n) for n in sizes]) if sizes else np.zeros(0, int)
        self._col_threshold = (
            np.concatenate([np.append(e, 0.0) if len(e) else np.zeros(1) for e in self.edges]) if sizes else np.zeros(0)
        )
        self._splittable = self._col_bin < (np.repeat(sizes, sizes) - 1) if sizes else np.zeros(0, bool)
        self._seg_start = np.repeat(self._offsets, sizes) if sizes else np.zeros(0, int)
        self._first_end = sizes[0] if sizes else 0
        return Xb

    def _hist(self, g: np.ndarray, rows: np.ndarray, slot: np.ndarray, n_nodes: int):
        """Gradient sums and counts per (node, feature bin) from a single ``bincount``."""
        width = self._width
        cells = (slot[:, None] * width + self._flat[rows]).ravel()
        hg = np.bincount(cells, weights=np.repeat(g[rows], self._n_feat), minlength=n_nodes * width)
        hc = np.bincount(cells, minlength=n_nodes * width).astype(float)
        return hg.reshape(n_nodes, width), hc.reshape(n_nodes, width)

    def _split_from_hist(self, hg: np.ndarray, hc: np.ndarray):
        """Best split per node from its histogram: arrays (gain, feature, bin, threshold);
        feature -1 where no split is valid. All features are scanned at once: a
        running sum over the concatenated bins minus the sum before each feature's
        first bin gives every left-side total."""
        p = self.params
        n_nodes = hg.shape[0]
        if not self._width:
            z = np.zeros(n_nodes)
            return z, np.full(n_nodes, -1), np.zeros(n_nodes, dtype=np.int64), z
        pad = np.zeros((n_nodes, 1))
        Cg = np.concatenate([pad, np.cumsum(hg, axis=1)], axis=1)
        Cc = np.concatenate([pad, np.cumsum(hc, axis=1)], axis=1)
        cg = Cg[:, 1:] - Cg[:, self._seg_start]
        cc = Cc[:, 1:] - Cc[:, self._seg_start]
        G = Cg[:, self._first_end]
        N = Cc[:, self._first_end]
        rg, rc = G[:, None] - cg, N[:, None] - cc
        floor = max(p.min_child_samples, 1)
        ok = (cc >= floor) & (rc >= floor) & self._splittable[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = cg * cg / (cc + p.reg_lambda) + rg * rg / (rc + p.reg_lambda) - (G * G / (N + p.reg_lambda + 1e-300))[:, None]
        gain = np.where(ok, gain, -np.inf)
        col = np.argmax(gain, axis=1)
        best = gain[np.arange(n_nodes), col]
        valid = best > 1e-12
        feat = np.where(valid, self._col_feature[col], -1)
        return np.where(valid, best, 0.0), feat, self._col_bin[col], self._col_threshold[col]

    def _best_splits(self, Xb: np.ndarray, g: np.ndarray, rows: np.ndarray, slot: np.ndarray, n_nodes: int):
        """Best split of every node at once (histograms of all nodes in one pass)."""
        return self._split_from_hist(*self._hist(g, rows, slot, n_nodes))

    def _leaf_values(self, g: np.ndarray, rows: np.ndarray, slot: np.ndarray, n_nodes: int) -> np.ndarray:
        G = np.bincount(slot, weights=g[rows], minlength=n_nodes)
        N = np.bincount(slot, minlength=n_nodes)
        return G / (N + self.params.reg_lambda)

    def _grow(self, Xb: np.ndarray, g: np.ndarray, rows: np.ndarray) -> _Tree:
        if self.params.max_leaves:
            return self._grow_leafwise(Xb, g, rows)
        return self._grow_depthwise(Xb, g, rows)

    def _grow_depthwise(self, Xb: np.ndarray, g: np.ndarray, rows: np.ndarray) -> _Tree:
        """Level by level: all nodes of a level are split from one pass per feature."""
        tree = _Tree()
        root = tree.add_leaf(float(self._leaf_values(g, rows, np.zeros(len(rows), dtype=np.int64), 1)[0]))
        active = [root]
        slot = np.zeros(len(rows), dtype=np.int64)
        for _ in range(self.params.max_depth or 6):
            if not active:
                break
            gain, feat, kbin, thr = self._best_splits(Xb, g, rows, slot, len(active))
            split_nodes = [i for i in range(len(active)) if feat[i] >= 0]
            if not split_nodes:
                break
            go_left = Xb[rows, np.maximum(feat[slot], 0)] <= kbin[slot]
            rank = np.full(len(active), -1, dtype=np.int64)
            rank[split_nodes] = np.arange(len(split_nodes))
            next_active = []
            for i in split_nodes:
                node = active[i]
                li = tree.add_leaf(0.0)
                ri = tree.add_leaf(0.0)
                tree.feature[node], tree.threshold[node] = int(feat[i]), float(thr[i])
                tree.left[node], tree.right[node] = li, ri
                next_active += [li, ri]
            r = rank[slot]
            new_slot = np.where(r >= 0, 2 * r + (~go_left).astype(np.int64), -1)
            keep = new_slot >= 0
            rows, slot = rows[keep], new_slot[keep]
            values = self._leaf_values(g, rows, slot, len(next_active))
            for s_, node in enumerate(next_active):
                tree.value[node] = float(values[s_])
            active = next_active
        return tree

    def _grow_leafwise(self, Xb: np.ndarray, g: np.ndarray, rows: np.ndarray) -> _Tree:
        """Best gain first until ``max_leaves`` leaves (or no valid split remains).

        Only the smaller child's histogram is counted; the larger one is the
        parent's minus it, so lopsided splits cost little.
        """
        p = self.params
        tree = _Tree()
        zeros = np.zeros(len(rows), dtype=np.int64)
        root = tree.add_leaf(float(self._leaf_values(g, rows, zeros, 1)[0]))
        hg, hc = self._hist(g, rows, zeros, 1)
        gain, feat, kbin, thr = self._split_from_hist(hg, hc)
        heap, counter, leaves = [], 0, 1
        if feat[0] >= 0:
            heapq.heappush(heap, (-gain[0], counter, root, rows, hg[0], hc[0], int(feat[0]), int(kbin[0]), float(thr[0])))
        max_depth = p.max_depth or 10**9
        depth = {root: 0}
        while heap and leaves < p.max_leaves:
            _, _, node, node_rows, phg, phc, j, k, t = heapq.heappop(heap)
            mask = Xb[node_rows, j] <= k
            lrows, rrows = node_rows[mask], node_rows[~mask]
            small, large = (lrows, rrows) if len(lrows) <= len(rrows) else (rrows, lrows)
            shg, shc = self._hist(g, small, np.zeros(len(small), dtype=np.int64), 1)
            lhg, lhc = phg - shg[0], phc - shc[0]
            if small is lrows:
                pair_g, pair_c = np.stack([shg[0], lhg]), np.stack([shc[0], lhc])
            else:
                pair_g, pair_c = np.stack([lhg, shg[0]]), np.stack([lhc, shc[0]])
            lv = g[lrows].sum() / (len(lrows) + p.reg_lambda)
            rv = g[rrows].sum() / (len(rrows) + p.reg_lambda)
            li, ri = tree.add_leaf(float(lv)), tree.add_leaf(float(rv))
            tree.feature[node], tree.threshold[node] = j, t
            tree.left[node], tree.right[node] = li, ri
            depth[li] = depth[ri] = depth[node] + 1
            leaves += 1
            if depth[li] >= max_depth:
                continue
            cg, cf, ck, ct = self._split_from_hist(pair_g, pair_c)
            for s_, (child, crow) in enumerate(((li, lrows), (ri, rrows))):
                if cf[s_] >= 0:
                    counter += 1
                    heapq.heappush(
                        heap, (-cg[s_], counter, child, crow, pair_g[s_], pair_c[s_], int(cf[s_]), int(ck[s_]), float(ct[s_]))
                    )
        return tree

    def fit(self, X: np.ndarray, y: np.ndarray) -> "HistogramBooster":
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        p = self.params
        rng = np.random.default_rng(p.seed)
        Xb = self._bin(X)
        self.base = float(y.mean()) if len(y) else 0.0
        pred = np.full(len(y), self.base)
        self.trees = []
        all_rows = np.arange(len(y))
        for _ in range(p.n_estimators):
            g = y - pred
            rows = all_rows
            if p.subsample < 1.0:
                m = max(1, int(round(p.subsample * len(y))))
                rows = np.sort(rng.choice(len(y), size=m, replace=False))
            tree = self._grow(Xb, g, rows)
            tree.value = [v * p.learning_rate for v in tree.value]
            self.trees.append(tree)
            pred = pred + tree.predict(X)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        out = np.full(len(X), self.base)
        for t in self.trees:
            out += t.predict(X)
        return out


def depthwise_params(n_estimators=100, learning_rate=0.3, max_depth=6, subsample=1.0, seed=42) -> BoosterParams:
    """Depth-wise trees with L2 leaf shrinkage 1 (the common XGBoost-style defaults)."""
    return BoosterParams(n_estimators, learning_rate, max_depth, None, 1, 1.0, subsample, 255, seed)


def leafwise_params(n_estimators=100, learning_rate=0.1, max_leaves=31, min_child_samples=20, seed=42) -> BoosterParams:
    """Leaf-wise trees (best gain first) with a leaf cap and a minimum leaf size."""
    return BoosterParams(n_estimators, learning_rate, None, max_leaves, min_child_samples, 0.0, 1.0, 255, seed)


def booster_to_json(model: HistogramBooster, features: list[str]) -> str:
    """Serialise a fitted booster (base value, trees, input order) as one JSON line."""
    import json

    return json.dumps(
        {
            "features": list(features),
            "base": model.base,
            "trees": [
                {"feature": t.feature, "threshold": t.threshold, "left": t.left, "right": t.right, "value": t.value}
                for t in model.trees
            ],
        }
    )


def booster_from_json(text: str) -> tuple[HistogramBooster, list[str]]:
    import json

    doc = json.loads(text)
    model = HistogramBooster(BoosterParams())
    model.base = float(doc["base"])
    model.trees = []
    for t in doc["trees"]:
        tree = _Tree(list(t["feature"]), list(t["threshold"]), list(t["left"]), list(t["right"]), list(t["value"]))
        model.trees.append(tree)
    return model, list(doc["features"])


def stored_trees(text: str) -> tuple[float, list[tuple]]:
    """Start value and ``(tree, node, split_on, threshold, value)`` rows of a serialised booster.

    Node 1 is each tree's root, and ``2 * node`` takes the inputs strictly below the
    threshold. The booster itself sends equal inputs left, so thresholds move up to
    the next larger number.
    """
    import json

    doc = json.loads(text)
    rows = []
    for number, tree in enumerate(doc["trees"], 1):
        waiting = [(0, 1)]
        while waiting:
            at, node = waiting.pop()
            if tree["feature"][at] < 0:
                rows.append((number, node, None, None, float(tree["value"][at])))
                continue
            threshold = float(np.nextafter(tree["threshold"][at], np.inf))
            rows.append((number, node, doc["features"][tree["feature"][at]], threshold, None))
            waiting += [(tree["left"][at], 2 * node), (tree["right"][at], 2 * node + 1)]
    return float(doc["base"]), rows
