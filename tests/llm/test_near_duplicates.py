"""Near-duplicate texts: pairs on one shared template, which all fall into the same buckets."""

import random

from pyspark.sql import functions as F

from taxlens.llm import near_duplicates


def test_every_pair_on_a_shared_template_is_linked(spark):
    r = random.Random(3)

    def words(n):
        return [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
    template, docs = words(150), []
    for pair in range(200):
        own = words(10)
        docs += [(2 * pair + i, " ".join(template + own + words(12))) for i in range(2)]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    classes = found.groupBy("root").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).collect()
    assert sorted(row.ids for row in classes) == [[2 * pair, 2 * pair + 1] for pair in range(200)]
