"""Patient-record warehousing and anomaly analytics on Spark.

``queries`` holds ready-to-run jobs over a data folder; ``operators`` the
DataFrame operators they are built from; ``plans`` the multi-step jobs
(detection, loads, dashboard pages, catalog definitions); ``sources`` the
readers and writers; ``streaming`` the Structured Streaming monitors.
"""
