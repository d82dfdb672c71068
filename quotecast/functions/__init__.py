"""Column expressions shared by the operators, and NumPy kernels run inside tasks."""
