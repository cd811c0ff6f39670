"""Column expressions shared by the jobs: parsing rules, calendar maths, groups."""
