"""treeframe: ID3 classification trees over large tables, on Spark DataFrames.

Subpackages:

- ``sources``: reading review folders (text files) and Parquet tables;
- ``functions``: column functions that parse raw text fields;
- ``operators``: line handling, features, subsets, statistics, tree learning
  and scoring, metrics and published-tree tools;
- ``plans``: the jobs built from them, each a function of a session and a
  folder of tables;
- ``streaming``: Structured Streaming jobs over arriving review files.
"""
