"""DataFrame transformations. They use their input's SparkSession and publish no output tables."""
