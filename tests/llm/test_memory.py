"""Encoding many long texts takes little memory in a task."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import os, resource
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F
    from tripmart.llm import pieces

    spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("to "), 3000).alias("text"))
    numbers = texts.select(pieces.encode(spark, F.col("text"), vocabulary).alias("numbers"))
    total = numbers.agg(F.sum(F.size("numbers"))).first()[0]

    @F.udf("long")
    def most_memory(x):
        # The session has one Python worker, which has encoded the texts.
        return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024

    print("result", total, spark.range(0, 1, 1, 1).select(most_memory("id")).first()[0])
    """
)


def test_encoding_long_texts_takes_little_memory(tmp_path):
    script = tmp_path / "encode.py"
    script.write_text(SCRIPT)
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]))
    out = subprocess.run([sys.executable, str(script)], capture_output=True, text=True, env=env, timeout=600)
    last = [line for line in out.stdout.splitlines() if line.startswith("result")]
    assert last, out.stderr[-3000:]
    total, megabytes = map(int, last[-1].split()[1:])
    # A word each, and the space at a text's end.
    assert total == 3000 * 3001
    assert megabytes < 350, megabytes
