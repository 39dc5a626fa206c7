"""fitledger: settlement and community-score reports for a fitness app, as Spark jobs.

The library turns dated warehouse snapshots (class assignments, sessions, coach
roster, posts, reactions, comments, honors, reports, verifications and tags) into
pay-period settlements and a ranked community score.  Every report is a pure
function from DataFrames to a DataFrame built from built-in Spark expressions;
``fitledger.plans`` holds the reports, ``fitledger.operators`` the reusable
table operators, ``fitledger.functions`` the column expressions,
``fitledger.sources`` the schema-checked readers and writers and
``fitledger.streaming`` the incremental versions.
"""

__version__ = "0.1.0"
