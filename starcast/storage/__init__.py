"""Storage for shared directories, intermediate results and tables maintained by batch jobs."""
