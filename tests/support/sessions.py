"""Local Spark session for tests. Set TEST_CORES to limit the number of cores it uses."""

import os

from flockmap.session import build_session


def create_local_session():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session(f"local[{os.environ.get('TEST_CORES', '*')}, 3]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
