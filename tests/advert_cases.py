"""Synthetic job adverts labelled with their expected extraction results.

They use different wording and cover different occupations than the sample tables.
Each case is (markup, required skills, preferred skills, visa stance, time zone), with skills joined by ', '.
"""

UNFAMILIAR_ADVERTS = [
    (
        "<h2>Meet Quillon</h2><p>We build billing software for dentists and started out on Rails.</p>"
        "<h2>Your toolkit</h2><ul><li>TypeScript</li><li>React and Node.js</li><li>3+ years with GraphQL</li></ul>"
        "<h2>Would be great</h2><ul><li>Cypress</li></ul><p>Unfortunately we can't offer visa sponsorship.</p>",
        "typescript, react, node.js, graphql",
        "cypress",
        "refused",
        None,
    ),
    (
        "<p><b>In this role you will</b></p><ul><li>Design ingestion services in Golang</li>"
        "<li>Automate releases using Argo CD</li><li>Pair with other engineers</li></ul>"
        "<p><b>You might be a fit if</b></p><ul><li>You have deep knowledge of Linux and networking</li>"
        "<li>Exposure to eBPF is a big plus</li></ul><p>You need to be online during PST business hours.</p>",
        "golang, argo cd, linux, networking",
        "ebpf",
        None,
        "PST",
    ),
    (
        "Senior analyst wanted. Proficiency in Excel and Power BI is essential. Familiarity with SAS or SPSS would be "
        "an advantage. We provide a generous training budget for Tableau. Candidates must be located between GMT-1 and "
        "GMT+3. H-1B sponsorship is possible for this position.",
        "excel, power bi",
        "sas, spss",
        "offered",
        "GMT-1 to GMT+3",
    ),
    (
        "<h3>What we're looking for</h3><ul><li><p>Hands-on experience with PyTorch or TensorFlow</p></li>"
        "<li><p>Solid understanding of causal inference</p></li><li><p>MLflow (optional)</p></li></ul>"
        "<h3>What's in it for you</h3><ul><li>Gym membership</li><li>A new MacBook</li></ul>",
        "pytorch, tensorflow, causal inference",
        "mlflow",
        None,
        None,
    ),
    (
        "Requirements\n- Kotlin\n- Jetpack Compose\n- Unit testing\nPluses\n- Swift\n- Firebase\nPerks\n- Free lunch\n"
        "How to apply:\nSend your CV by Friday 17:00 CET. This role is not eligible for sponsorship.",
        "kotlin, jetpack compose, unit testing",
        "swift, firebase",
        "refused",
        None,
    ),
    (
        "<h4>Tech stack</h4><p>Elixir, Phoenix, RabbitMQ</p><h4>Logistics</h4><p>We will help with your work permit. "
        "Your working hours should overlap with either CET or EET. Prior knowledge of Erlang is not necessary.</p>",
        "elixir, phoenix, rabbitmq",
        "",
        "offered",
        "CET or EET",
    ),
    (
        "<div><strong>Skills:</strong> Figma, Sketch, usability testing</div><div><strong>Bonus:</strong> Framer</div>"
        "<div><strong>Benefits:</strong> Adobe licence, dental plan</div><div>Visa sponsorship: no</div>",
        "figma, sketch, usability testing",
        "framer",
        "refused",
        None,
    ),
    (
        "<h2>Day to day</h2><ul><li>Reconcile accounts in QuickBooks</li><li>Prepare board packs "
        "with Google Slides</li>"
        "</ul><h2>Essential</h2><ul><li>Financial modelling</li><li>IFRS</li></ul><h2>Desirable</h2>"
        "<ul><li>NetSuite experience</li></ul><p>The founders work from London on GMT.</p>",
        "quickbooks, google slides, financial modelling, ifrs",
        "netsuite",
        None,
        None,
    ),
    (
        "you should be fluent in c# and comfortable with unity. blender is a plus, as is houdini. you won't need "
        "maya. we are happy to sponsor visas, no strings attached. applicants have to live within utc+1 to utc+4.",
        "c#, unity",
        "blender, houdini",
        "offered",
        "UTC+1 to UTC+4",
    ),
    (
        "<h3>Company</h3><p>Varnholt runs the largest Cassandra cluster in the region.</p><h3>Must-haves</h3><ul>"
        "<li>Ansible and/or Puppet</li><li>Experience with CI/CD, e.g. Jenkins</li><li>Bash scripting</li></ul>"
        "<h3>Good to know</h3><p>Applicants who need a visa cannot be sponsored. Time zone: US Eastern Time.</p>",
        "ansible, puppet, ci/cd, jenkins, bash scripting",
        "",
        "refused",
        "US EASTERN TIME",
    ),
    (
        "<p>We are hiring a growth marketer. You know HubSpot inside out and have experience with SEO and Google Ads. "
        "It would be great if you also know Webflow. Our customers love our Shopify app.</p>",
        "hubspot, seo, google ads",
        "webflow",
        None,
        None,
    ),
    (
        "<h2>About the role</h2><p>You will maintain our warehouse using ClickHouse and Dagster.</p><h2>About you</h2>"
        "<ul><li>Expert in dimensional modelling</li><li>Strong Python skills</li><li>Polars preferred</li></ul>"
        "<p>We offer relocation and visa support. A four-hour overlap with AEST is required.</p>",
        "clickhouse, dagster, dimensional modelling, python",
        "polars",
        "offered",
        "AEST",
    ),
    (
        "<h3>The team</h3><p>We are twelve people who care about clean code.</p><h3>What you need to succeed</h3><ul>"
        "<li>At least 5 years of professional Ruby development</li><li>A track record with Sidekiq and Memcached</li>"
        "<li>You are at home in Vim</li></ul><h3>Icing on the cake</h3><ul><li>Some Haskell</li></ul>",
        "ruby, sidekiq, memcached, vim",
        "haskell",
        None,
        None,
    ),
    (
        "<p>The ideal candidate is skilled in AutoCAD, Revit and BIM. Knowledge of Rhino is "
        "desirable but not essential."
        "</p><p>We are not in a position to sponsor work visas. Meetings are scheduled in IST, so "
        "you must be available "
        "then.</p>",
        "autocad, revit, bim",
        "rhino",
        "refused",
        "IST",
    ),
    (
        "<h2>Responsibilities</h2><ol><li>Run experiments in Optimizely</li><li>Facilitate Kanban ceremonies</li>"
        "<li>Track adoption through Amplitude</li></ol><h2>Qualifications</h2><ol><li>Conjoint analysis</li>"
        "<li>Mixpanel a plus</li></ol><p>Relocation package and visa sponsorship provided.</p>",
        "optimizely, kanban, amplitude, conjoint analysis",
        "mixpanel",
        "offered",
        None,
    ),
    (
        "## Stack\n* Vue\n* Laravel, MySQL\n## Nice if you have\n* Tailwind CSS\n## Why us\n* Yearly retreat\n"
        "We do not sponsor. Remote within GMT+0 – GMT+3 only.",
        "vue, laravel, mysql",
        "tailwind css",
        "refused",
        "GMT+0 to GMT+3",
    ),
    (
        "<p><strong>Must have</strong></p><ul><li>Working knowledge of Splunk or Elastic</li><li>Threat modelling</li>"
        "<li>Penetration testing (Burp Suite, Metasploit)</li></ul><p><strong>Not needed</strong></p><ul><li>COBOL</li>"
        "</ul><p>On-call shifts follow CST.</p>",
        "splunk, elastic, threat modelling, penetration testing, burp suite, metasploit",
        "",
        None,
        "CST",
    ),
    (
        "<p>You have used Salesforce and Gong before. Ideally, you have also worked with Outreach. We don't expect any "
        "Apex. We'll take care of your visa. Please be based in the EST or CST time zones.</p>",
        "salesforce, gong",
        "outreach",
        "offered",
        "EST or CST",
    ),
    (
        "<h3>Who you are</h3><ul><li>Confident with R and Stata</li><li>Trained in survival analysis</li></ul>"
        "<h3>Pluses</h3><ul><li>Experience building dashboards in Shiny</li></ul><h3>Our promise to you</h3><ul>"
        "<li>Private healthcare</li><li>Sabbaticals</li></ul><p>There is no visa sponsorship for this role.</p>",
        "r, stata, survival analysis",
        "dashboards, shiny",
        "refused",
        None,
    ),
    (
        "<p>Required: Verilog, VHDL. Preferred: SystemC.</p><p>Our lab in Pune runs on IST. We gladly sponsor H-1B and "
        "green cards for people who don't have them.</p>",
        "verilog, vhdl",
        "systemc",
        "offered",
        None,
    ),
]

# Cases covering idioms, degrees, soft skills, employment terms and text that follows a list.
IDIOMATIC_ADVERTS = [
    (
        "<h3>Minimum qualifications</h3><ul><li>Bachelor's degree in Computer Science or a related field</li><li>5+ "
        "years of experience writing Kotlin and Swift</li><li>Excellent written and verbal communication "
        "skills</li></ul><h3>Preferred qualifications</h3><ul><li>Experience with cloud platforms (e.g., AWS, "
        "GCP)</li></ul><p>We are not in a position to sponsor employment visas.</p>",
        "kotlin, swift",
        "aws, gcp",
        "refused",
        None,
    ),
    (
        "<p>You know your way around Ansible and Puppet. It would be a bonus if you have touched Nomad. Don't worry "
        "if you haven't used Consul. Expect four hours of overlap with US Eastern.</p>",
        "ansible, puppet",
        "nomad",
        None,
        "US EASTERN",
    ),
    (
        "<h3>About you</h3><ul><li>Experience with relational databases such as MySQL or Oracle</li><li>Experience "
        "working in a fast-paced environment</li><li>A track record of shipping Elixir</li><li>Strong problem-solving"
        " skills</li></ul><p>Visa sponsorship: yes.</p>",
        "relational databases, mysql, oracle, elixir",
        "",
        "offered",
        None,
    ),
    (
        "<p>The ideal candidate is proficient in SolidWorks, AutoCAD and MATLAB. Knowledge of ANSYS is not a must. "
        "You should be reachable from 9am to 1pm AEST.</p>",
        "solidworks, autocad, matlab",
        "ansys",
        None,
        "AEST",
    ),
    (
        "<h3>Tech stack</h3><ul><li>Backend: Django, Celery</li><li>Frontend: Vue</li></ul><h3>Good to know</h3><p>We"
        " will teach you Haskell. Sponsorship may be considered for exceptional candidates.</p>",
        "django, celery, vue",
        "",
        "offered",
        None,
    ),
    (
        "<p>We are looking for someone who has mastered Figma and Sketch. Any experience of Framer will be considered"
        " an asset. Prior Webflow experience isn't necessary. The company does not provide immigration "
        "sponsorship.</p>",
        "figma, sketch",
        "framer",
        "refused",
        None,
    ),
    (
        "<h3>Requirements</h3><ul><li>Python (3+ years)</li><li>At least one of Prefect, Dagster or "
        "Luigi</li><li>Expert-level SQL</li><li>Fluent German</li><li>Self-motivated</li></ul><h3>It would be awesome"
        " if you had</h3><ul><li>Polars</li></ul><p>Time zone: UTC+1 to UTC+4</p>",
        "python, prefect, dagster, luigi, sql",
        "polars",
        None,
        "UTC+1 to UTC+4",
    ),
    (
        "<p>NetSuite and QuickBooks are the tools you will live in. Xero is a definite plus. Our support desk answers"
        " from 8 to 6 GMT. Visa and relocation costs are covered.</p>",
        "netsuite, quickbooks",
        "xero",
        "offered",
        None,
    ),
    (
        "<h3>You have</h3><ul><li>Experience administering Okta and Jamf</li><li>Scripting in Bash or "
        "PowerShell</li><li>Ability to write clean Perl</li></ul><h3>Why Brightmoor?</h3><ul><li>Stock "
        "options</li><li>Udemy</li></ul>",
        "okta, jamf, scripting, bash, powershell, perl",
        "",
        None,
        None,
    ),
    (
        "<p>Must be adept at Photoshop and Illustrator. We'd be thrilled if you also know Blender. No prior knowledge"
        " of Maya is required. This position is not eligible for visa sponsorship. Stand-up is at 10:00 CET and you "
        "are expected to attend.</p>",
        "photoshop, illustrator",
        "blender",
        "refused",
        "CET",
    ),
    (
        "<h3>Essential</h3><p>SAP, Ariba</p><h3>Desirable</h3><p>Coupa</p><h3>Location</h3><ul><li>Lisbon</li></ul><h"
        "3>Contract</h3><ul><li>Permanent</li></ul><p>We are a licensed visa sponsor.</p>",
        "sap, ariba",
        "coupa",
        "offered",
        None,
    ),
    (
        "<p>You have a solid foundation in Bayesian statistics and are conversant with Stan. Candidates with Julia "
        "experience will be given preference. Any time zone is fine, although most of us work in CET.</p>",
        "bayesian statistics, stan",
        "julia",
        None,
        None,
    ),
    (
        "<h2>What you'll need</h2><ul><li>Master's degree in Mathematics or Physics</li><li>4 years of experience "
        "developing in Clojure</li><li>Good knowledge of RabbitMQ and Cassandra</li><li>Outstanding interpersonal "
        "skills</li></ul><h2>Extra points</h2><ul><li>Datomic</li></ul><p>We are unable to provide visa support.</p>",
        "clojure, rabbitmq, cassandra",
        "datomic",
        "refused",
        None,
    ),
    (
        "<p>You are at ease with HubSpot and Marketo. Having used Braze is a big advantage. You'll learn Iterable on "
        "the job. The role follows UK hours (GMT).</p>",
        "hubspot, marketo",
        "braze",
        None,
        "GMT",
    ),
    (
        "<h3>Skills</h3><ul><li>Languages: Ruby, Crystal</li><li>Experience configuring "
        "Nginx</li><li>Detail-oriented</li><li>Native Spanish</li></ul><h3>Location</h3><ul><li>Madrid</li></ul><p>We"
        " will sponsor a work visa for the right person.</p>",
        "ruby, crystal, nginx",
        "",
        "offered",
        None,
    ),
    (
        "<p>Strong command of Revit is mandatory, and Navisworks would be ideal. Our founders met at a Rhino "
        "conference. You must be able to work in Mountain Time.</p>",
        "revit",
        "navisworks",
        None,
        "MOUNTAIN TIME",
    ),
    (
        "<h3>Your background</h3><ul><li>You have shipped apps using Flutter</li><li>Deep familiarity with Firebase "
        "(2+ years)</li><li>Strong organisational skills</li></ul><h3>We'd be delighted "
        "by</h3><ul><li>Fastlane</li></ul><h3>Why Tarnwick</h3><ul><li>Coursera</li></ul>",
        "flutter, firebase",
        "fastlane",
        None,
        None,
    ),
    (
        "<p>Applicants need to be well versed in IFRS and GAAP. Preference will be given to applicants who know "
        "Hyperion. Sponsorship is not offered. Payroll runs at midnight UTC.</p>",
        "ifrs, gaap",
        "hyperion",
        "refused",
        None,
    ),
    (
        "<h3>Responsibilities</h3><ul><li>Write end-to-end tests in Playwright</li><li>Report to the head of "
        "quality</li></ul><h3>Requirements</h3><ul><li>Selenium or Appium</li><li>Postman is a nice "
        "extra</li></ul><p>You are located within UTC-5 to UTC-8.</p>",
        "playwright, selenium, appium",
        "postman",
        None,
        "UTC-5 to UTC-8",
    ),
    (
        "<p>We expect fluency in Unity and C#. It's fine if you have never used Houdini. Some Unreal experience would"
        " be lovely. We can help you obtain a work permit.</p>",
        "unity, c#",
        "unreal",
        "offered",
        None,
    ),
    (
        "<h2>The opportunity</h2><p>Join a small group that runs payments for "
        "cinemas.</p><h2>Qualifications</h2><ul><li>3-5 years in a backend role</li><li>Production experience with "
        "Spring Boot and Hibernate</li><li>You understand OAuth and SAML</li><li>Comfortable giving "
        "feedback</li></ul><h2>Not required, but cool</h2><ul><li>Quarkus</li></ul><p>Work authorization required; we"
        " do not sponsor.</p>",
        "spring boot, hibernate, oauth, saml",
        "quarkus",
        "refused",
        None,
    ),
    (
        "<p>Day to day you will be writing Scala and querying ClickHouse. If you have Druid experience, even better. "
        "We ask that you overlap at least 3 hours with Pacific Time. Perks include a Spotify subscription.</p>",
        "scala, clickhouse",
        "druid",
        None,
        "PACIFIC TIME",
    ),
    (
        "<h3>What you bring</h3><ul><li>Proven expertise in SEO and Google Analytics</li><li>Hands-on with Ahrefs, "
        "Semrush or similar</li><li>A passion for storytelling</li></ul><h3>Bonus</h3><ul><li>Basic "
        "HTML/CSS</li></ul><p>Relocation and visa assistance provided.</p>",
        "seo, google analytics, ahrefs, semrush",
        "html, css",
        "offered",
        None,
    ),
    (
        "<p>To succeed you need a firm grip on Zendesk and Intercom. Knowing Freshdesk won't hurt. Shifts run "
        "2pm-10pm IST. Our HQ is in Dublin.</p>",
        "zendesk, intercom",
        "freshdesk",
        None,
        "IST",
    ),
    (
        "<h4>Must-haves</h4><ul><li>Embedded C and FreeRTOS</li><li>Debugging with JTAG</li><li>Knowledge of "
        "protocols like SPI, I2C and UART</li></ul><h4>Nice-to-haves</h4><ul><li>Zephyr</li><li>Some "
        "Altium</li></ul><p>We're sorry, but we can't sponsor visas right now.</p>",
        "embedded c, freertos, jtag, spi, i2c, uart",
        "zephyr, altium",
        "refused",
        None,
    ),
    (
        "<p>Our analysts use Alteryx and Qlik every day, so you should too. Certification in ITIL is highly regarded."
        " Interviews take place in EST.</p>",
        "alteryx, qlik",
        "itil",
        None,
        None,
    ),
    (
        "<h3>Who we need</h3><ul><li>Someone with 6+ years of PHP and Laravel</li><li>Excellent Redis "
        "knowledge</li><li>Team spirit</li></ul><h3>Our offer</h3><ul><li>JetBrains licence</li><li>Visa "
        "sponsorship</li></ul><p>Remote within CET +/- 2 hours.</p>",
        "php, laravel, redis",
        "",
        "offered",
        "CET",
    ),
    (
        "<p>Candidates should demonstrate competency in Workday and Greenhouse. Exposure to Lattice is considered a "
        "strong plus. Experience with Oracle is not expected. We are not able to offer sponsorship for this "
        "vacancy.</p>",
        "workday, greenhouse",
        "lattice",
        "refused",
        None,
    ),
]

# Maps each sentence to the country codes it restricts applicants to (empty if there is no restriction).
COUNTRY_SENTENCES = {
    "This position is only available to candidates in Canada.": "CA",
    "You must hold a valid work permit for Switzerland.": "CH",
    "Must be a US citizen or green card holder.": "US",
    "We're hiring across Germany, Austria and Switzerland.": "AT CH DE",
    "The successful candidate will be based in Ireland.": "IE",
    "This role can be performed from anywhere in Mexico.": "MX",
    "You can work from anywhere in Brazil.": "BR",
    "Eligible countries: Ghana, Kenya, Nigeria": "GH KE NG",
    "Candidates must have legal authorization for employment in the United States.": "US",
    "You must be a tax resident of Estonia.": "EE",
    "We are looking for an engineer based in Colombia.": "CO",
    "This role requires residence in Belgium.": "BE",
    "You will manage our hiring in India.": "",
    "You will support employees in France.": "",
    "Our remote team in Romania is growing.": "",
    "You will help citizens of Ukraine find housing.": "",
    "We recently opened in Singapore.": "",
    "You must be willing to travel to China.": "",
    "Our app is available only in Japan.": "",
    "You must be fluent in the tax law of Italy.": "",
    "Living in Greece is a plus.": "",
    "For US-based employees we offer a 401(k).": "",
    "If you are based in the UK, you also get a pension.": "",
    "You need to call Australia home.": "AU",
    "Applicants have to be resident in New Zealand.": "NZ",
    "We hire worldwide, including in Peru.": "",
    "This opportunity is exclusively for people living in Portugal.": "PT",
    "You should already have the right to work in Ireland.": "IE",
    "We are seeking a designer located in Morocco.": "MA",
    "The job may be done from anywhere within Canada.": "CA",
    "Candidates are required to reside in the Philippines.": "PH",
    "You must be legally employable in Sweden.": "SE",
    "Only applicants in South Africa will be contacted.": "ZA",
    "Proof of Singapore residency is required.": "SG",
    "You will recruit candidates in Poland for our clients.": "",
    "If you live in Germany, we add a rail pass.": "",
    "Our service is limited to Turkey for now.": "",
    "You will interview residents of Nepal.": "",
    "Our retreat is in Croatia.": "",
    "Employees based in Spain get meal vouchers.": "",
    "You must be able to visit suppliers in Thailand.": "",
    "You have to be located in Chile.": "CL",
    "You'll need to be a resident of Austria to apply.": "AT",
    "This job is open only to applicants located in Kenya or Tanzania.": "KE TZ",
    "Due to payroll rules, you must be living in Poland.": "PL",
    "We require that you are eligible to work in Canada.": "CA",
    "Remote within the United States.": "US",
    "This is a fully remote position in Germany.": "DE",
    "Valid Australia work rights are essential.": "AU",
    "You are based in France or Belgium.": "BE FR",
    "Our engineers are spread across Spain and Italy.": "",
    "You will open our first office in Egypt.": "",
    "There is no need to be based in Norway.": "",
    "Quarterly meetups are held in Iceland.": "",
    "Experience selling in Brazil is required.": "",
    "We can only accept applications from India at present.": "IN",
}
