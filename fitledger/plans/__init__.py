"""The reports, each a function of DataFrames and rules.

``settlement`` (class settlement and course bonus counts), ``coaching``
(coaching analyses and current-state tables), ``checks`` (load checks and
quarantines), ``community`` (features and the community score),
``community_reports`` (reports built on the score and the community tables),
``sketches`` (approximate dashboards), ``network`` (graph reports) and
``models`` (learned reports).  Every module also offers ``run_*`` functions of
``(spark, data_dir)`` that read the warehouse folder with the default rules.
"""
