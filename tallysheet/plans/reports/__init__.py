"""Build, summarise and publish the project report and the worker-month report."""
