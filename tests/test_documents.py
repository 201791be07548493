"""Document readers on small made-up documents (names, IDs and values are
invented for the test)."""

from fleetlens.operators import documents as doc


def _docs(spark, items):
    return spark.createDataFrame(items, "path string, text string")


MANIFEST = """<Applications>
  <Application><Name>Tool A</Name><Publisher>Acme</Publisher><SoftwareVersion>1.0</SoftwareVersion>
    <Licensed>Yes</Licensed><ManualInstallation>no</ManualInstallation><AppV>True</AppV>
    <DeploymentType><MSIInstallationFileLocation>\\\\srv\\a.msi</MSIInstallationFileLocation></DeploymentType>
    <DeploymentType><Name>Script kind</Name><ContentLocation>\\\\srv\\a\\</ContentLocation>
      <InstallationProgram>setup.exe</InstallationProgram></DeploymentType>
  </Application>
  <Application><Name>Tool B</Name><Licensed>No</Licensed></Application>
</Applications>"""


def test_app_manifests(spark):
    rows = doc.read_app_manifests(_docs(spark, [("m.xml", MANIFEST), ("bad.xml", "<Applications><x>")])).collect()
    a = sorted(((r.name, r.deployment_type, r.installer, tuple(r.categories or [])) for r in rows if not r.corrupt),
               key=repr)
    assert sorted(a, key=repr) == sorted([("Tool A", "Script kind", "Script", ("Licensed", "App-V")),
                                          ("Tool A", "\\\\srv\\a.msi", "MSI", ("Licensed", "App-V")),
                                          ("Tool B", None, None, ())], key=repr)
    assert [r.corrupt for r in rows if r.path == "bad.xml"] == [True]


def test_policy_backups(spark):
    text = "<BackupInst><GPODisplayName><![CDATA[Baseline - Computer]]></GPODisplayName></BackupInst>"
    rows = doc.read_policy_backups(_docs(spark, [("/b/{1234-AB}/bkupInfo.xml", text),
                                                 ("/b/{1234-AB}/other.xml", text)])).collect()
    assert [(r.display_name, r.backup_id) for r in rows] == [("Baseline - Computer", "{1234-AB}")]


# Made up: one entry for each way in which an exclusion can be off, one key that isn't about exclusions, one empty key.
EXCLUSIONS = """<SecurityPolicy Name="Lab &amp; test machines">
<PolicySection Disabled="false"><LocalGroupPolicySettings>
<AddKey Name="Q\\Processes"><AddValue Name="render.exe"/><AddValue Name="old.exe" Disabled="true"/></AddKey>
<AddKey Name="Q\\Paths" Disabled="true"><AddValue Name="E:\\Scratch"/></AddKey>
<AddKey Name="Q\\Schedule"><AddValue Name="02:00"/></AddKey>
<AddKey Name="Q\\Extensions"/>
</LocalGroupPolicySettings></PolicySection>
<PolicySection Disabled="true"><LocalGroupPolicySettings>
<AddKey Name="Q\\Extensions"><AddValue Name=".tmp7"/></AddKey>
</LocalGroupPolicySettings></PolicySection></SecurityPolicy>"""


def test_exclusions_are_off_with_their_entry_key_or_section(spark):
    rows = sorted(tuple(r) for r in doc.read_av_exclusions(_docs(spark, [("lab.xml", EXCLUSIONS)])).collect())
    name = "Lab & test machines"
    assert rows == [(name, "Extensions", ".tmp7", True), (name, "Paths", "E:\\Scratch", True),
                    (name, "Processes", "old.exe", True), (name, "Processes", "render.exe", False)]


# Made up: escaped characters in a name and in a value, and an application without any setting.
MITIGATIONS = """<MitigationPolicy>
<AppConfig Executable="R&amp;D &lt;beta&gt;.exe"><Fonts Audit="false" Note="say &quot;no&quot;"/></AppConfig>
<AppConfig Executable="plain.exe"></AppConfig>
</MitigationPolicy>"""


def test_mitigation_names_and_values_are_decoded(spark):
    rows = sorted(tuple(r) for r in doc.read_mitigation_policies(_docs(spark, [("lab.xml", MITIGATIONS)])).collect())
    assert rows == [("R&D <beta>.exe", "Fonts", "Audit", "false"), ("R&D <beta>.exe", "Fonts", "Note", 'say "no"')]


PROFILE = """{"@odata.type": "#x.config", "displayName": "Baseline - Computer",
 "omaSettings": [
   {"@odata.type": "#x.omaSettingString", "displayName": "Mode", "omaUri": "./Device/A", "value": "<enabled/>"},
   {"@odata.type": "#x.omaSettingInteger", "displayName": "Level", "omaUri": "./Device/B", "value": 3}]}"""


def test_profile_settings(spark):
    rows = [tuple(r) for r in doc.read_profile_settings(_docs(spark, [("p.json", PROFILE)])).collect()]
    assert rows == [("Baseline - Computer", 1, "Mode", "./Device/A", "<enabled/>", "#x.omaSettingString"),
                    ("Baseline - Computer", 2, "Level", "./Device/B", "3", "#x.omaSettingInteger")]


ROLES = """<SMS_Roles><SMS_Role RoleName="Operator" CopiedFromID="R1"><Operations>
  <Operation GrantedOperations="5" ObjectTypeID="1" />
  <Operation GrantedOperations="2147483648" ObjectTypeID="9" /></Operations></SMS_Role></SMS_Roles>"""


def test_role_grants(spark):
    rows = sorted(tuple(r) for r in doc.read_role_grants(_docs(spark, [("r.xml", ROLES)])).collect())
    assert rows == [("Operator", 1, 0), ("Operator", 1, 2), ("Operator", 9, 31)]


INI = """[Settings]
Priority=Default, Model
; comment
[Default]
OSInstall=Y
SkipWizard = YES = really
osinstall=N
[Model]
X=1
[default]
OSInstall=Z
"""


def test_ini_rules_first_section_and_key_win(spark):
    rows = sorted((r.section, r.key, r.value) for r in doc.read_ini_rules(_docs(spark, [("c.ini", INI)])).collect())
    assert rows == [("Default", "OSInstall", "Y"), ("Default", "SkipWizard", "YES = really"), ("Model", "X", "1"),
                    ("Settings", "Priority", "Default, Model")]
