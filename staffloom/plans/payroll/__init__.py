"""Payroll reports by department and salary grade, and salary comparisons."""

from staffloom.plans.payroll.comparisons import (
    above_company_average,
    above_department_average,
    company_salary_levels,
    nth_highest_salaries,
    paid_below_leads,
    pay_inversion_counts,
    salary_ranking,
)
from staffloom.plans.payroll.departments import (
    department_headcount,
    department_payroll,
    high_paying_departments,
    top_earner_per_department,
)
from staffloom.plans.payroll.grades import (
    department_grade_grid,
    employee_salary_grades,
    grade_coverage,
    grade_rollup,
)
from staffloom.plans.payroll.offers import hire_pay_comparison
from staffloom.plans.payroll.subtotals import (
    headcount_grouping_sets,
    headcount_pivot,
    payroll_rollup,
)

__all__ = [
    "above_company_average",
    "above_department_average",
    "company_salary_levels",
    "department_grade_grid",
    "department_headcount",
    "department_payroll",
    "employee_salary_grades",
    "grade_coverage",
    "grade_rollup",
    "headcount_grouping_sets",
    "headcount_pivot",
    "high_paying_departments",
    "hire_pay_comparison",
    "nth_highest_salaries",
    "paid_below_leads",
    "pay_inversion_counts",
    "payroll_rollup",
    "salary_ranking",
    "top_earner_per_department",
]
