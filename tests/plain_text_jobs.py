"""Plain-Python text jobs over the test tables, for comparison with the Spark jobs."""
import collections, numpy as np, pandas as pd
def lines(d):
    tl = pd.read_parquet(f"{d}/text_lines.parquet")
    return tl.drop_duplicates("line_id")
def toks(text, lower=True):
    if text is None: return []
    return (text.lower() if lower else text).split()
def tokenize(d):
    tl = lines(d).sort_values(["doc_key","line_no","line_id"])
    out = []
    for doc, g in tl.groupby("doc_key", sort=False):
        pos = 0
        for t in g.text:
            for w in toks(t):
                out.append((doc, pos, w)); pos += 1
    return pd.DataFrame(out, columns=["doc_key","pos","word"])
def vocab(d, min_count=5):
    words = lines(d).text.map(toks).explode().dropna()
    table = words.to_frame("word").groupby("word", as_index=False).size().rename(columns={"size": "count"})
    table = table[table["count"] >= min_count].sort_values("word").sort_values("count", ascending=False, kind="stable")
    return table.reset_index(drop=True).rename_axis("word_id").reset_index()
def encode(d, min_count=5):
    v = vocab(d, min_count); w2i = dict(zip(v.word, v.word_id))
    t = tokenize(d)
    t = t[t.word.isin(w2i)].copy()
    t["word_id"] = t.word.map(w2i); t = t.rename(columns={"pos": "src_pos"})
    t["pos"] = t.groupby("doc_key").cumcount()
    return t
def pairs(d, W=5):
    e = encode(d)
    out = []
    for doc, g in e.groupby("doc_key"):
        ids = g.sort_values("pos").word_id.to_numpy(); n = len(ids)
        for p in range(n):
            for o in range(-W, W + 1):
                if o and 0 <= p + o < n: out.append((doc, p, o, ids[p], ids[p + o]))
    return pd.DataFrame(out, columns=["doc_key","pos","offset","center_id","context_id"])
def stream_counts(d):
    c = collections.Counter(w for t in lines(d).text for w in toks(t))
    return pd.DataFrame(list(c.items()), columns=["word","count"])
def token_volume(d):
    tl = pd.read_parquet(f"{d}/text_lines.parquet").sort_values(["ingested_at","line_id"])
    seen, mx, rows, late = set(), None, collections.defaultdict(lambda: [0,0]), []
    for r in tl.itertuples():
        prior = mx
        if mx is None or r.written_at > mx: mx = r.written_at
        if r.line_id in seen: continue
        seen.add(r.line_id)
        if prior is not None and r.written_at < prior - pd.Timedelta(hours=24):
            late.append(r.line_id); continue
        h = r.written_at.floor("h")
        rows[h][0] += 1; rows[h][1] += len(toks(r.text))
    return pd.DataFrame([(k, v[0], v[1]) for k, v in rows.items()], columns=["window_start","lines","tokens"]), late
def new_words(d):
    tl = lines(d)
    first = {}
    for r in tl.itertuples():
        for w in toks(r.text):
            if w not in first or r.ingested_at < first[w]: first[w] = r.ingested_at
    s = pd.Series(first).dt.tz_convert("UTC").dt.date.value_counts()
    return s
