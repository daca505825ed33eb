"""Jobs: each function takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.  Jobs that write files
work in a fresh folder below the cluster's shared ``spark.checkpoint.dir``."""
