"""The star schema builds, the analyses over them and the jobs that write them."""
