"""The retail tables: stages, reports and the jobs that run them over a source folder."""
