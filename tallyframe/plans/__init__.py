"""The jobs: each module holds one capability's transformations and the
``(spark, tables_dir)`` queries built from them."""
