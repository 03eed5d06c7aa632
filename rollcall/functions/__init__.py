"""Scalar functions: grade codes, roles, statuses, IDs and names."""

from rollcall.functions.grades import CEDS_GRADES, HOMEROOM_GRADES, grade_to_ceds, is_homeroom_grade
from rollcall.functions.registry import TRANSFORMS, get_transform, register_transform
from rollcall.functions.rules import (
    blend_id,
    blend_name,
    class_id_with_year,
    class_name,
    email_template,
    enroll_status,
    homeroom_class_id,
    homeroom_name,
    map_role,
    safe_float,
    session_key,
    truncate_name,
    user_id,
    user_role,
)
from rollcall.functions.text import blank_to_null, is_blank, not_blank, strip

__all__ = [
    "CEDS_GRADES", "HOMEROOM_GRADES", "TRANSFORMS", "blank_to_null", "blend_id", "blend_name",
    "class_id_with_year", "class_name", "email_template", "enroll_status", "get_transform",
    "grade_to_ceds", "homeroom_class_id", "homeroom_name", "is_blank", "is_homeroom_grade",
    "map_role", "not_blank", "register_transform", "safe_float", "session_key", "strip",
    "truncate_name", "user_id", "user_role",
]
