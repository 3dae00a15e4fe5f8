"""Sources and sinks.

Two sources produce the same raw representation of a delivery so that one set
of cleaning rules serves both:

* ``market_files``  CSV drop folders, one file per market, as delivered;
* ``feed_tables``   the same deliveries landed as a manifest table
                    (``feed_files``) and a line table (``listings``).

The representation is a pair of DataFrames: *files* (``file_path``,
``file_name``, ``drop_id``, ``received_at``, ``header``, ``has_extra_field``)
and *lines* (``file_path``, ``line_no`` and one text column per feed column).

``stages`` writes and reads Parquet stages with an all-or-nothing commit, and
``jdbc`` exports to and reads from a relational database.
"""
