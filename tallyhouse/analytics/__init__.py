"""Business analytics over the warehouse staging tables. Revenue covers only completed orders unless noted otherwise."""
