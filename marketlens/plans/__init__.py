"""Jobs and reports. Every public function takes a SparkSession and the folder of
the raw tables and returns a DataFrame, so any of them can be run, tested or
scheduled the same way."""
