import math
import os
from collections import Counter

from pyspark.sql import functions as F

from wayfarer.llm.segment_sampling import Lattice, decode, sampled_segmentations

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_samples_follow_the_distribution():
    lattice, first, p = Lattice(PATH), Counter(), {}
    weighted = 0.0
    for seed in range(3000):
        cuts = lattice.sample("the cat", 3, seed)
        assert len({tuple(ids) for ids, _, _ in cuts}) == 3
        first[tuple(cuts[0][0])] += 1
        p |= {tuple(ids): math.exp(log_p) for ids, log_p, _ in cuts}
        weighted += sum(math.exp(log_p) / inclusion for _, log_p, inclusion in cuts) / 3000
    assert abs(sum(p.values()) - 1) < 0.01
    assert all(abs(first[cut] / 3000 - share) < 0.03 for cut, share in p.items())
    assert abs(weighted - 1) < 0.02  # weights of 1 / inclusion make up for what is not sampled


def test_every_sample_decodes_to_its_text(spark):
    texts = ["Hello  world\n été ✓ 😀", "", None, "a", " lead and trail ", "x" * 500]
    turns = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] * 2, "conv_id long, text string, ids int")
    rows = turns.select("conv_id", "text", sampled_segmentations(turns["text"], PATH, [turns["conv_id"]]).alias("samples")).persist()
    for row in rows.select("conv_id", "text", F.explode("samples.ids").alias("ids")).select("text", decode(F.col("ids"), PATH).alias("back")).collect():
        assert row.back == (row.text or "")
    seen = [tuple(tuple(s.ids) for s in r.samples) for r in sorted(rows.collect(), key=lambda r: r.conv_id)]
    assert seen[::2] == seen[1::2] and all(len(set(s)) == len(s) for s in seen)
