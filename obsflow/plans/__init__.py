"""Jobs: each takes a session and the folder holding the input tables and returns
the job's result as a DataFrame. Jobs that write create their tables under a fresh
folder in the cluster's shared checkpoint location."""
