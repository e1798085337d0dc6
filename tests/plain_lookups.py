"""Plain-Python lookups over the test tables, one request at a time, for comparison with the jobs."""
import json, math, numpy as np, pandas as pd
SRC = {"input","output","average"}
def load(d):
    lr = pd.read_parquet(f"{d}/lookup_requests.parquet")
    vr = pd.read_parquet(f"{d}/vector_rows.parquet")
    tr = pd.read_parquet(f"{d}/train_runs.parquet")
    return lr, vr, tr
def eps_of(tr):
    out = {}
    for r in tr.itertuples():
        e = 1e-12
        try:
            c = json.loads(r.config_json) if r.config_json else None
            if isinstance(c, dict) and "cosine_eps" in c:
                e = float(c["cosine_eps"])
        except Exception: pass
        out[r.run_id] = e
    return out
def vec(row, src):
    if src == "input": return None if row.w_in is None else np.asarray(row.w_in, dtype=np.float64)
    if src == "output": return None if row.w_out is None else np.asarray(row.w_out, dtype=np.float64)
    if row.w_out is None or row.w_in is None: return None
    return ((np.asarray(row.w_in, np.float64) + np.asarray(row.w_out, np.float64)) / 2).astype(np.float32).astype(np.float64)
def cos(a, b, e):
    return float(np.dot(a, b) / max(math.sqrt(np.dot(a,a))*math.sqrt(np.dot(b,b)), e))
def topk(snap, src, q, k, excl, e):
    res = []
    for r in snap.itertuples():
        if r.word_id in excl: continue
        v = vec(r, src)
        if v is None or q is None or len(v) != len(q): continue
        s = cos(q, v, e)
        if math.isnan(s): continue
        res.append((-s, r.word_id, r.word, s))
    res.sort()
    return [(i + 1, wid, w, s) for i, (_, wid, w, s) in enumerate(res[:k])]
def answer(d):
    lr, vr, tr = load(d)
    eps = eps_of(tr)
    finals = vr.groupby("run_id").epoch.max().to_dict()
    snaps = {k: g for k, g in vr.groupby(["run_id", "epoch"])}
    out, quar = [], []
    for r in lr.itertuples():
        if r.run_id not in finals: quar.append((r.request_id, "unknown_run")); continue
        ep = finals[r.run_id] if pd.isna(r.epoch) else int(r.epoch)
        if (r.run_id, ep) not in snaps: quar.append((r.request_id, "unknown_snapshot")); continue
        snap = snaps[(r.run_id, ep)]
        src = "input" if r.source is None else r.source
        if src not in SRC: quar.append((r.request_id, "bad_source")); continue
        k = 5 if pd.isna(r.top_k) else int(r.top_k)
        if k < 0: quar.append((r.request_id, "bad_top_k")); continue
        words = None if r.words is None else list(r.words)
        need = {"neighbors": lambda n: n == 1, "inspect": lambda n: n >= 1, "analogy": lambda n: n == 3, "similarity": lambda n: n == 2}
        if r.kind == "vector":
            ok = r.query_vector is not None
        else:
            ok = words is not None and all(w is not None for w in words) and need[r.kind](len(words))
        if not ok: quar.append((r.request_id, "bad_words")); continue
        w2row = {x.word: x for x in snap.itertuples()}
        if r.kind != "neighbors" and r.kind != "vector" and any(w not in w2row for w in words):
            quar.append((r.request_id, "unknown_word")); continue
        dim = max(len(x) for x in snap.w_in)
        if r.kind == "vector" and len(r.query_vector) != dim: quar.append((r.request_id, "dim_mismatch")); continue
        e = eps.get(r.run_id, 1e-12)
        if k == 0: continue
        if r.kind == "neighbors":
            if words[0] not in w2row: continue
            row = w2row[words[0]]
            for t in topk(snap, src, vec(row, src), k, {row.word_id}, e): out.append((r.request_id, 0) + t)
        elif r.kind == "inspect":
            for i, w in enumerate(words):
                row = w2row[w]
                for t in topk(snap, src, vec(row, src), k, {row.word_id}, e): out.append((r.request_id, i) + t)
        elif r.kind == "analogy":
            a, b, c = [w2row[w] for w in words]
            va, vb, vc = vec(a, src), vec(b, src), vec(c, src)
            if va is None or vb is None or vc is None: continue
            q = vb - va + vc
            for t in topk(snap, src, q, k, {a.word_id, b.word_id, c.word_id}, e): out.append((r.request_id, 0) + t)
        elif r.kind == "vector":
            ex = {w2row[w].word_id for w in (r.exclude_words if r.exclude_words is not None else []) if w in w2row}
            for t in topk(snap, src, np.asarray(r.query_vector, np.float64), k, ex, e): out.append((r.request_id, 0) + t)
        elif r.kind == "similarity":
            a, b = [vec(w2row[w], src) for w in words]
            s = None if a is None or b is None else cos(a, b, e)
            out.append((r.request_id, 0, 0, None, None, s))
    return pd.DataFrame(out, columns=["request_id","item","rank","word_id","word","score"]), pd.DataFrame(quar, columns=["request_id","reason"])
