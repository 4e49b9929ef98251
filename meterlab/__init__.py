"""Fleet-scale smart-meter analytics on Apache Spark.

``functions``  column expressions: date parts, tariffs, rounding, validation rules
``sources``    I/O for meter text files, input tables and job output tables
``operators``  DataFrame transformations: cleaning, data quality, profiles, billing, reports
``models``     clustering, similarity, forecasting and classification
``plans``      restartable batch jobs that read, transform and write
``streaming``  streaming jobs for ingestion, repair and monitoring
``queries``    predefined queries over a table directory, called as ``query(spark, data_dir)``
"""

__version__ = "0.1.0"
